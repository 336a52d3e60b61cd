"""Toxic passages, spelling variants and token alignment against plain versions of each."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from playerpulse.llm import spelling, token_alignment, toxicity

# Made-up texts with odd spacing, marks and scripts.
ODD = [None, "", " ", "\n", "ARE!! x\n", "  two  spaces \n\nx", "▁x", "<|endoftext|> <s> <0x0A>", "日本語 “quote,” é x", "x ", "\nx",
       "naïve\tq\r\n", "\x00\x01", "a\nb ", "a b 　c", "ab" * 5000, "x" * 3000, "🙂🙂 é"]


# ---------------------------------------------------------------- spelling


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def made_up_words(seed=1, n=400):
    rng = random.Random(seed)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 7))): rng.randint(3, 40) for _ in range(n)}
    return list(words.items())


def plain_variants(words):
    counts, near = dict(words), defaultdict(list)
    for a in counts:
        near[a] = sorted((b for b in counts if one_edit_apart(a, b)), key=lambda b: (-counts[b], b))
    form = {w: near[w][0] for w in counts if near[w] and counts[near[w][0]] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in words}


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    words = made_up_words()
    table = spark.createDataFrame([(w, n, "x") for w, n in words], "word string, n bigint, form string")
    expected = plain_variants(words)
    for cell_rows in (5_000, 7):  # the second limit splits nearly every key
        monkeypatch.setattr(spelling.near_pairs, "__defaults__", (cell_rows,))
        found = spelling.group_variants(table).collect()
        assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected
        assert len(found) == len(words)


def test_words_are_counted_over_whole_texts(spark, docs):
    rows = docs([(1, "Naïve NAÏVE naïve, über-cool Kelvin"), (2, None), (3, ""), (4, "naïve 12 naïve"), (4, "naïve 12 naïve")])
    runs = spelling.word_runs(rows)
    # Only A to Z are lowered, and the Kelvin sign is no letter here.
    assert Counter(r.word for r in runs.collect()) == {"naïve": 6, "naÏve": 1, "über": 1, "cool": 1, "elvin": 1}
    assert [(r.word, r.n) for r in spelling.count_words(runs).collect()] == [("naïve", 6)]
    assert spelling.group_variants(spelling.count_words(spelling.word_runs(docs([])))).count() == 0


def test_a_form_must_be_more_frequent(spark):
    with pytest.raises(ValueError, match="dominance"):
        spelling.group_variants(spark.createDataFrame([("aaaaa", 3)], "word string, n bigint"), dominance=1)


# ---------------------------------------------------------------- alignment


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_TOKENIZER))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_MODEL))


def plain_groups(text, tokenizers):
    """Groups of ids, cut where both tokenizers' tokens end; the character offsets come from the libraries."""
    a, b = tokenizers
    if not text:
        return []
    spaced = " " + text
    byte_of = {c: bytes([i]) for i, c in _visible_bytes().items()}
    a_ids = a.encode(spaced, add_special_tokens=False).ids
    a_bytes = [b"".join(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
    b_ids = b.encode(text)
    b_bytes = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == spaced.encode():
        return []
    ends = [np.cumsum([len(x) for x in side]) for side in (a_bytes, b_bytes)]
    common = np.intersect1d(*ends)
    parts = [np.split(ids, np.searchsorted(e, common[:-1], side="right")) for ids, e in zip((a_ids, b_ids), ends)]
    return [(left.tolist(), right.tolist()) for left, right in zip(*parts)]


def _visible_bytes():
    shown, hidden = {}, 0
    for i in range(256):
        if i in (*range(33, 127), *range(161, 173), *range(174, 256)):
            shown[i] = chr(i)
        else:
            shown[i], hidden = chr(256 + hidden), hidden + 1
    return shown


def test_alignment_equals_a_scan_of_both_encodings(docs, tokenizers):
    rng = random.Random(2)
    words = "The river, Über naïve 42 x!! end.\nNext (see “it”) tokenization unbelievable".split(" ")
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(30)]
    rows = list(enumerate(texts)) + [(3, "The river"), (3, "The river")]  # repeated rows are documents of their own
    groups = [plain_groups(t, tokenizers) for _, t in rows]
    links = [Counter((a, b) for left, right in g for a in left for b in right) for g in groups]
    count = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    expected = Counter(
        (i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g),
         ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g), found.total(),
         sum(n for pair, n in found.items() if count[pair] == highest[pair[0]]), sum(n * count[pair] for pair, n in found.items()))
        for (i, _), g, found in zip(rows, groups, links))
    aligned = token_alignment.align_documents(docs(rows))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    for broadcast_pairs in (100_000, 20):  # with the second limit most pairs are joined by a shuffle
        found = token_alignment.rate_links(aligned, broadcast_pairs).select(*columns).collect()
        assert Counter(map(tuple, found)) == expected
    assert token_alignment.rate_links(token_alignment.align_documents(docs([]))).count() == 0


# ---------------------------------------------------------------- toxicity


def plain_segments(scores):
    """All maximal segments by definition: the best one, then those on both sides of it."""
    def search(begin, end):
        found = [(sum(scores[i:j]), i - j, -i, i, j) for i in range(begin, end) for j in range(i + 1, end + 1)]
        if not found or max(found)[0] <= 0:
            return []
        # Of equal scores the shortest segment: nothing that adds nothing belongs to it.
        best = max(found)
        return [*search(begin, best[3]), (best[3], best[4] - 1, best[0]), *search(best[4], end)]
    return search(0, len(scores))


def test_scan_finds_every_maximal_segment():
    rng = random.Random(3)
    for _ in range(300):
        scores = [rng.choice([-1, -1, -1, 1.3, 2.7, 0.4]) for _ in range(rng.randint(0, 14))]
        places = [i for i, s in enumerate(scores) if s > 0]
        found = toxicity.best_segments(places, [scores[i] for i in places], -1)
        expected = plain_segments(scores)
        assert [f[:2] for f in found] == [e[:2] for e in expected]
        assert [f[2] for f in found] == pytest.approx([e[2] for e in expected])


def made_up_corpus(n=600):
    """Invented texts; every fourth is marked toxic and holds some of three invented insults, one of them inflected."""
    rng = random.Random(4)
    plain = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(30, 300))
        if i % 4 == 0:
            for _ in range(rng.randint(2, 5)):
                words.insert(rng.randrange(len(words)), rng.choice(["ZORK", "blarg!", "quuxi" + rng.choice(plain)]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_held_out_toxic_texts_are_told_apart(spark, docs):
    corpus = made_up_corpus()
    labels = spark.createDataFrame([(i, t) for i, _, t in corpus if i < 400] + [(9_999, None)], "doc_id bigint, toxic int")
    texts = docs([(i, t) for i, t, _ in corpus])
    model = toxicity.learn_toxicity(texts, labels)
    rated = {r.doc_id: r for r in toxicity.rate_toxicity(texts, model).collect()}
    held_out = [(rated[i], t, text) for i, text, t in corpus if i >= 400]
    assert np.mean([r.predicted == t for r, t, _ in held_out]) >= 0.98
    for r, t, text in held_out:
        assert 0 <= r.score <= 1
        for p in r.passages if t else []:
            assert any(x in text[p.begin: p.end] for x in ("ZORK", "blarg", "quuxi"))

    odd = {r.doc_id: r for r in toxicity.rate_toxicity(docs(list(enumerate(ODD))), model).collect()}
    assert len(odd) == len(ODD) and all(r.score == odd[0].score and r.predicted == 0 for r in odd.values())
    assert toxicity.rate_toxicity(docs([]), model).count() == 0


def test_without_both_kinds_of_labels_every_text_gets_their_share(spark, docs):
    texts = docs([(1, "one"), (2, None)])
    for labels, score in (([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)):
        model = toxicity.learn_toxicity(texts, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        assert [r.score for r in toxicity.rate_toxicity(texts, model).collect()] == pytest.approx([score] * 2, abs=1e-6)
