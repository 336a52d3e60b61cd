"""Rules, languages, quality scores, fingerprints and repeats against plain versions of each."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import xxhash

import corpus_pipeline
from playerpulse.llm import language_id, quality_model, quality_rules, simhash, text_repeats
from playerpulse.llm.run_index import build_index, join_segments, repeated_places

WORDS = "alpha beta gamma delta the of and to river stone light Über naïve 42 x".split()
# Made-up texts with odd spacing, repeats, symbols and lengths.
ODD = [None, "", "   ", "\n\t", "a", "a b", "one two three", "é è", "# # #", "the end\nthe end\nthe end\r\n",
       " ".join(["spam"] * 300), "a" * 400, "日本語 " * 60]


def texts(seed, n=40):
    rng = random.Random(seed)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(1, 200))) for _ in range(n)]
    made += [made[0], made[1] + " tail", "head " + made[2], made[3][20:] + made[4]]
    return list(enumerate(ODD + made))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_rules_count_like_a_plain_scan(docs):
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs(texts(1))).collect()}
    for i, text in texts(1):
        words, r = words_of(text), rows[i]
        windows = [tuple(words[k: k + 3]) for k in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if count[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.apply_quality_rules(docs([])).where("kept").count() == 0


def test_windows_with_nearly_equal_hashes_are_no_repeats(docs):
    # The first 48 bits of the two outer windows' hashes are equal.
    text = " ".join(["w2488857 x y", *map(str, range(60_000)), "w72942372 x y"])
    found = quality_rules.apply_quality_rules(docs([(1, text), (2, f"{text} {text}")])).orderBy("doc_id").collect()
    assert [r.n_repeat_words for r in found] == [0, 2 * 60_006]


def test_word_probabilities_equal_the_sum_over_paths(monkeypatch):
    monkeypatch.setattr(language_id, "STRETCH", 3)
    rng = np.random.default_rng(1)
    scores, links = rng.normal(size=(9, 2)).astype("f4"), rng.normal(size=(2, 2)).astype("f4")
    ahead, back, _, _ = language_id.forward_backward(scores, links, np.array([5, 0, 4]))
    both = ahead * back
    for low, n in ((0, 5), (5, 4)):
        want = np.zeros((n, 2))
        for path in itertools.product((0, 1), repeat=n + 1):
            weight = np.exp(sum(scores[low + i, path[i + 1]] + links[path[i], path[i + 1]] for i in range(n)))
            for i in range(n):
                want[i, path[i + 1]] += weight
        got = both[low: low + n] / both[low: low + n].sum(axis=1, keepdims=True)
        assert np.allclose(got, want / want.sum(axis=1, keepdims=True), atol=1e-5)


def test_languages_of_unseen_and_mixed_texts(spark):
    vocabulary = {"en": "the house with three green doors thing", "de": "das schöne Haus nicht über zwei Straßen"}
    rng = random.Random(5)
    say = lambda lang, n: " ".join(rng.choices(vocabulary[lang].split(), k=n))
    rows = [(i, say(lang, 30), lang) for i, lang in enumerate(["en", "de"] * 40)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = [(0, say("en", 9), None), (1, say("de", 9), None), (2, say("de", 600) + say("en", 9), None), (3, None, "en"),
             (4, "12 — …", "de"), (5, "", None)]
    found = language_id.identify_languages(spark.createDataFrame(asked, "doc_id bigint, text string, lang string"), model)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["en", "de", "de", "und", "und", "und"]
    mixed = model.marginals(language_id.find_words([f"{say('en', 8)} {say('de', 8)}"])).argmax(axis=1)
    assert mixed.tolist() == [model.languages.index("en")] * 8 + [model.languages.index("de")] * 8
    assert language_id.learn_languages(found.where("false").select("doc_id", "text", "lang")) is None


def test_languages_without_latin_letters(spark):
    vocabulary = {"en": "the house with three green doors thing".split(), "ru": "дом с тремя зелёными дверями и окно".split(),
                  "el": "το σπίτι με τρεις πράσινες πόρτες".split(), "zh": list("這座房子有三扇綠色的門，我們在裡面。")}
    rng = random.Random(6)
    say = lambda lang, n: ("" if lang == "zh" else " ").join(rng.choices(vocabulary[lang], k=n))
    schema = "doc_id bigint, text string, lang string"
    rows = spark.createDataFrame([(i, say(lang, 30), lang) for i, lang in enumerate([*vocabulary] * 30)], schema)
    asked = spark.createDataFrame([(i, say(lang, 12), lang) for i, lang in enumerate([*vocabulary] * 5)], schema)
    for known in (rows, rows.where("lang != 'en'")):
        found = language_id.identify_languages(asked, language_id.learn_languages(known))
        taught = {r.lang for r in known.select("lang").distinct().collect()}
        assert all(r.lang_pred == r.lang for r in found.collect() if r.lang in taught)


def test_unlabelled_texts_with_letters_stay(spark):
    rows = [(0, "the house", None), (1, "дом", None), (2, "12 — …", None), (3, "", None), (4, None, None), (5, "42", "en")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_texts_without_a_main_language_go(spark):
    vocabulary = {"en": "the house with three green doors thing", "de": "das schöne Haus nicht über zwei Straßen",
                  "es": "la casa tiene puertas verdes pero pequeñas"}
    rng = random.Random(7)
    say = lambda lang, n: " ".join(rng.choices(vocabulary[lang].split(), k=n))
    rows = [(i, say(lang, 30), lang) for i, lang in enumerate([*vocabulary] * 40)]
    mixed = [(1000, f"{say('en', 24)} {say('de', 20)} {say('es', 20)}", None)]
    table = spark.createDataFrame(rows + mixed, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(120))


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        good = i % 3 > 0
        words = rng.choices(WORDS, k=rng.randint(20, 80))
        rows.append((i, " ".join(words if good else [w + "***" for w in words]), int(good)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality_model.learn_quality(table, table.where("doc_id < 400"))
    rated = quality_model.rate_quality(table.drop("quality"), model).where("doc_id >= 400").collect()
    assert np.mean([r.predicted == rows[r.doc_id][2] for r in rated]) > 0.97
    odd = quality_model.rate_quality(spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string"), model)
    assert all(0 <= r.score <= 1 for r in odd.collect())
    assert quality_model.learn_quality(table, table.where("false")) is None


def test_near_segments_share_a_code_word():
    patterns, starts = simhash._error_patterns()
    leaders = patterns[starts[:-1]]  # one word for each way to lie between code words
    errors = [sum(1 << b for b in bits) for n in range(3) for bits in itertools.combinations(range(23), n)]

    def sets(values):
        row, index = simhash.near_codewords(values)
        return set(zip(row.tolist(), index.tolist(), strict=True))

    own = sets(leaders)
    for error in errors[::7]:
        assert {row for row, _ in own & sets(leaders ^ error)} == set(range(len(leaders)))


def test_fingerprint_groups_equal_brute_force(docs, spark):
    rows = texts(3)
    prints = {}
    for i, text in rows:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k: k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    found = simhash.group_near_duplicates(docs(rows)).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    # Chains of prints four bits apart, more than one cell of a split key would hold.
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(12)]
    for _ in range(150):
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    root = list(range(len(values)))
    for _ in values:
        for a, b in itertools.combinations(range(len(values)), 2):
            if (values[a] ^ values[b]).bit_count() <= 4:
                root[a] = root[b] = min(root[a], root[b])
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    linked = simhash.link_fingerprints(spark.createDataFrame(signed, "doc_id bigint, print bigint"))
    assert [r.component_id for r in linked.orderBy("doc_id").collect()] == root


def test_run_index_finds_every_repeat():
    for seed in range(60):
        rng = random.Random(seed)
        alphabet, length = bytes(rng.sample(range(256), rng.choice([1, 2, 3]))), rng.choice([2, 3, 8])
        base = [bytes(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(3)]
        segments = [b"".join(rng.choices(base, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 8))]
        text, begin = join_segments(segments)
        seen, want = set(), []
        for segment, start in zip(segments, begin.tolist(), strict=True):
            for i in range(len(segment) - length + 1):
                if segment[i: i + length] in seen:
                    want.append(start + i)
                seen.add(segment[i: i + length])
        assert repeated_places(build_index(text), length).tolist() == want


def test_equal_strings_share_a_key_in_batches_of_any_size(monkeypatch):
    hashes = text_repeats._gram_hashes
    # Hashes that differ in few bits, as the least ones of a string may.
    monkeypatch.setattr(text_repeats, "_gram_hashes", lambda data: hashes(data) & np.uint64(0xFFFFF))
    string, long = random.Random(8).randbytes(150), random.Random(9).randbytes(1 << 20)
    alone, among = text_repeats.find_segments([string]), text_repeats.find_segments([string, long])
    assert alone.equals(among[among["text"] == 0])


def removed(rows, length=100):
    """Bytes, removed bytes, spans and digest per document, string by string."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if data[p: p + length] in seen:
                gone[p: p + length] = b"\1" * length
            seen.add(data[p: p + length])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(map(bool, bytes(gone).split(b"\0")))
        out[i] = len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()
    return out


def test_repeats_equal_a_search_string_by_string(docs, monkeypatch):
    rows = texts(7)
    assert {r[0]: tuple(r[1:]) for r in text_repeats.measure_repeats(docs(rows)).collect()} == removed(rows)
    # The same with every shared hash treated as frequent, and with those of over 3 segments.
    monkeypatch.setattr(text_repeats, "KEY_ROWS", 3)
    assert {r[0]: tuple(r[1:]) for r in text_repeats.measure_repeats(docs(rows)).collect()} == removed(rows)
    monkeypatch.setattr(text_repeats, "KEY_ROWS", 1)
    assert {r[0]: tuple(r[1:]) for r in text_repeats.measure_repeats(docs(rows)).collect()} == removed(rows)
    cut = text_repeats.remove_repeats(docs(rows))
    assert cut.columns == ["doc_id", "text", "key"] and cut.count() == len(rows)
    assert text_repeats.measure_repeats(docs([])).count() == 0


def test_strings_have_equal_hashes_only_if_equal():
    data = random.Random(4).choices(b"ab", k=3000)
    for length in (1, 7, 8, 100):
        strings = [bytes(data[i: i + length]) for i in range(len(data) - length + 1)]
        hashes = text_repeats.string_hashes(bytes(data), length, 1)
        assert len(hashes) == len(strings) and len(set(hashes.tolist())) == len(set(strings)) == len(set(zip(hashes.tolist(), strings, strict=True)))


def test_rows_of_a_shared_passage_grow_with_its_documents():
    rng = random.Random(5)
    passage = rng.randbytes(150)

    def rows(documents):
        segments = pd.DataFrame({"doc_id": range(documents), "start": 3, "segment": [passage + rng.randbytes(20) for _ in range(documents)]})
        return sum(map(len, text_repeats.first_places(segments)))

    assert rows(400) <= 2 * rows(200) <= 4 * rows(100)


# Plain prose, each text written for this test.
PROSE = {
    "Russian": "Утром мы вышли из дома и пошли к реке. На берегу никого не было, и вода была очень холодной. Мой брат сказал, "
               "что летом он купался здесь каждый день, но я ему не поверил. Потом мы сели на старую лодку и долго смотрели на "
               "другой берег, где в тумане стояла маленькая белая церковь и паслись на лугу коровы. К обеду мы вернулись домой.",
    "Greek": "Το πρωί βγήκαμε από το σπίτι και πήγαμε στο ποτάμι. Στην όχθη δεν ήταν κανείς και το νερό ήταν πολύ κρύο. Ο αδελφός "
             "μου είπε ότι το καλοκαίρι κολυμπούσε εδώ κάθε μέρα, αλλά δεν τον πίστεψα. Μετά καθίσαμε σε μια παλιά βάρκα και "
             "κοιτάζαμε για ώρα την άλλη όχθη, όπου στην ομίχλη φαινόταν μια μικρή άσπρη εκκλησία και το λιβάδι με τα ζώα.",
    "Polish": "Rano wyszliśmy z domu i poszliśmy nad rzekę. Na brzegu nie było nikogo, a woda była bardzo zimna. Mój brat mówił, "
              "że latem kąpał się tu codziennie, ale ja mu nie uwierzyłem. Potem usiedliśmy na starej łodzi i długo patrzyliśmy "
              "na drugi brzeg, gdzie we mgle stał mały biały kościół, a na łące pasły się krowy. Na obiad wróciliśmy do domu.",
    "capitals": "IN THE MORNING WE LEFT THE HOUSE AND WALKED TO THE RIVER. NOBODY WAS ON THE BANK AND THE WATER WAS VERY COLD. MY "
                "BROTHER SAID THAT HE SWAM HERE EVERY DAY IN SUMMER BUT I DID NOT BELIEVE HIM. THEN WE SAT IN AN OLD BOAT AND "
                "LOOKED AT THE OTHER BANK WHERE A SMALL WHITE CHURCH STOOD IN THE MIST. WE WERE HOME AGAIN FOR LUNCH.",
}


def test_prose_of_any_language_stays_and_junk_goes(docs):
    rng = random.Random(12)
    junk = [" ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randint(6, 12))) for _ in range(80)),
            " ".join(f"{w}***" for w in rng.choices(WORDS, k=80)), " ".join(["buy now cheap"] * 40)]
    texts = [*PROSE.values(), *junk]
    kept = {r.doc_id for r in quality_rules.apply_quality_rules(docs(list(enumerate(texts)))).where("kept").collect()}
    assert kept == set(range(len(PROSE)))


def test_repeated_rows_are_no_copies_of_each_other(docs):
    one, two, three = (" ".join(random.Random(s).choices("abcdefgh", k=200)) for s in (1, 2, 3))
    rows = [(1, one), (1, one), (2, "x" + one), (3, two), (3, two + "!"), (4, two), (5, three + three), (5, three + three)]
    left = sorted((r.doc_id, r.text) for r in text_repeats.remove_repeats(docs(rows)).collect())
    # Texts that share an id stay, and do not count as earlier.
    assert left == [(1, one), (1, one), (2, "x"), (3, two), (3, two + "!"), (4, two), (5, three), (5, three)]


def test_pipeline_keeps_the_columns_of_its_input(spark, scratch):
    rng = random.Random(13)
    vocabulary = [a + b for a in "river stone light house green door north quick winter".split() for b in "s ed ing er ly ful ness y".split()]

    def prose(n=120):
        return " ".join(rng.choice(vocabulary + ["the", "of", "and", "to"] * 4) for _ in range(n))

    shared = prose(60)
    texts = [prose() for _ in range(20)] + ["too short", None, "# # # " * 40]
    texts += [texts[0], texts[1], f"{prose()} {shared} {prose()}", f"{prose()} {shared} {prose()}"]
    table = spark.createDataFrame([(i, t, "en", "mine", -1, "mine", 0.5, "own") for i, t in enumerate(texts)],
                                  "doc_id bigint, text string, lang string, kept string, n_words int, lang_pred string, score double, row string")
    docs = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.schema.names == table.columns, name
        assert docs.select("kept", "n_words", "lang_pred", "score", "row").distinct().collect() == [("mine", -1, "mine", 0.5, "own")]
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) == {*range(20), 25, 26} and shared in left[25] and shared not in left[26]
    table.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == set(left)
