"""Archives, packed ids, pieces and vectors: exact round trips and brute force."""

import base64
import glob
import hashlib
import os
import zlib

import numpy as np
import pytest
import zstandard
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playerpulse.llm import length_packing, pieces, token_matrix, vector_links, warc

TEXTS = [None, "", "Hello, World! It's 12.5°", "two  spaces\n\n new \t tab ", "naïve ñandú 日本 \U0001f600", "a" * 3000,
         "word " * 2500, "<|endoftext|> plain <|ENDOFTEXT|>", "x\x01y \x02"]


def test_archives_round_trip_and_reject_damage(spark, scratch):
    pages = [(i, f"http://a/{i}", text) for i, text in enumerate(["<p>é</p>" * 40, None, "short", "short", "<p>é</p>" * 40, ""])]
    rows = spark.createDataFrame(pages * 30 + [(9, None, "x" * 50000)], "page_id bigint, url string, html string")
    assert warc.write_archives(rows, f"{scratch}/a", archive_bytes=20000) == 181
    read = warc.read_archives(spark, f"{scratch}/a").collect()
    assert len(read) == 181
    assert {(r.page_id, r.record_type, r.refers_to) for r in read} == {
        (0, "response", None), (1, "response", None), (2, "response", None), (3, "response", None), (4, "revisit", 0),
        (5, "response", None), (9, "response", None)}
    html = {i: (t or "").encode() for i, _, t in pages} | {9: b"x" * 50000}
    assert all(r.payload_bytes == len(html[r.page_id]) for r in read)
    assert all(bytes(r.payload) == html[r.page_id] for r in read if r.record_type == "response")
    data = max((open(f, "rb").read() for f in glob.glob(f"{scratch}/a/*.zst")), key=len)
    for broken in (data[:-3], data[:50] + b"\0\0\0\0" + data[54:], data + b"junk bytes"):
        with pytest.raises(warc.WarcError):
            list(warc.read_archive(broken))
    record = warc.encode_record(1, None, b"abc", "0" * 64, None, "2026-01-01T00:00:00Z")
    with pytest.raises(warc.WarcError, match="digest"):
        warc.decode_record(record)
    with pytest.raises(warc.WarcError, match="Content-Length"):
        warc.decode_record(record[:-1])


def test_archives_of_other_crawlers(spark, scratch):
    """Records as other tools write them, made up for this test."""
    body = b"<p>caf\xe9</p>"
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\nodd line\r\n\r\n"
    sha1 = base64.b32encode(hashlib.sha1(body).digest()).decode()

    def record(kind, number, block, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", "WARC-Date: 2026-01-01T00:00:00Z",
                 f"Content-Length: {len(block)}", *more]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    web = "Content-Type: application/http; msgtype="
    records = [
        record("warcinfo", 1, b"software: other\r\n", "Content-Type: application/warc-fields", "WARC-Filename: a", "  b"),
        record("request", 2, b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", web + "request", "WARC-Concurrent-To: <urn:uuid:3>"),
        record("response", 3, http + body, web + "response", f"WARC-Payload-Digest: sha1:{sha1}", "WARC-Target-URI: http://a/"),
        record("revisit", 4, http, web + "response", f"WARC-Payload-Digest: sha1:{sha1}", "WARC-Refers-To: <urn:uuid:3>"),
        record("response", 5, http + body, web + "response"),
        record("resource", 6, body, "Content-Type: text/html", "WARC-Block-Digest: sha1:" + hashlib.sha1(body).hexdigest())]
    os.makedirs(f"{scratch}/other")
    with open(f"{scratch}/other/a.warc.zst", "wb") as file:
        file.write(b"".join(map(zstandard.compress, records)))
    found = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, f"{scratch}/other").collect()}
    assert [found[i].record_type for i in range(1, 7)] == ["warcinfo", "request", "response", "revisit", "response", "resource"]
    assert all(bytes(found[i].payload) == body and found[i].payload_digest == hashlib.sha256(body).hexdigest() for i in (3, 5, 6))
    assert (found[4].payload, found[4].payload_bytes, found[4].refers_to_record) == (None, None, "<urn:uuid:3>")
    assert all(r.page_id is None and r.refers_to is None for r in found.values())
    for at, name in ((2, "payload"), (5, "block")):
        with pytest.raises(warc.WarcError, match=name):
            warc.decode_record(records[at].replace(b"caf", b"cat"))


def test_frequent_pages_refer_like_rare_ones(spark, scratch):
    big = 1 << 60
    pages = [(big + i, f"u{i}", "hot" * 50 if i % 3 else f"page {i % 10}" * 20) for i in range(90)] + [(None, None, "hot" * 50), (None, None, None)]
    rows = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    plans = [sorted(map(str, warc.with_references(rows, share=share).collect())) for share in (1, 10, 10_000)]
    assert plans[0] == plans[1] == plans[2]
    first = {}
    for i, _, html in pages[:90]:
        first.setdefault(html, i)
    warc.write_archives(rows, f"{scratch}/b")
    read = warc.read_archives(spark, f"{scratch}/b").collect()
    assert {(r.page_id, r.refers_to) for r in read} == {
        (i, None if first.get(html, i) == i else first[html]) for i, _, html in pages}
    assert warc.write_archives(rows.limit(0), f"{scratch}/c") == 0


def test_length_plan_packs_every_piece_once(docs):
    rows = list(enumerate(TEXTS * 3))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], length_packing.TOKENIZER_FILE))
    packed = length_packing.pack_documents(docs(rows), capacity=64).collect()
    for i, text in rows:
        own = sorted((p for p in packed if p.doc_id == i), key=lambda p: p.piece)
        assert sum(p.length for p in own) == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert all(p.length == 64 for p in own[:-1])
    places = sorted((p.sequence_id, p.offset, p.length) for p in packed)
    for (s, at, n), (t, next_at, _) in zip(places, places[1:], strict=False):
        assert next_at == (at + n if s == t else 0) and at + n <= 64
    assert length_packing.pack_documents(docs([])).count() == 0


def test_length_plan_holds_the_ids_of_whole_texts(docs):
    texts = ["hello,”", "end.” “(see", "wort“, x…)", "don’t—it's", "über, ½%", "हिन्दी, İ.", "H\u0331 T\u0308, \u0344", *TEXTS[:5]]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], length_packing.TOKENIZER_FILE))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, length_packing.END_ID] for t in texts]
    packed = length_packing.pack_documents(docs(list(enumerate(texts)))).collect()
    assert {p.doc_id: p.ids_crc32 for p in packed} == {i: zlib.crc32(np.array(v, "<u4")) for i, v in enumerate(ids)}


def test_token_matrix_keeps_every_id(docs):
    rows = list(enumerate(TEXTS))
    packed = token_matrix.pack_token_ids(docs(rows), capacity=256).collect()
    ids = token_matrix.unpack_token_ids(packed)
    ranks = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks.encode_special_tokens = True
    assert {i: v.tolist() for i, v in ids.items()} == {
        i: [*ranks.encode(t or "", add_special_tokens=False).ids, token_matrix.END_ID] for i, t in rows}
    for row in packed:
        positions, ends = np.frombuffer(row["positions"], "<u2"), row["cumulative_lengths"]
        assert all(positions[a:b].tolist() == list(range(b - a)) for a, b in zip(ends, ends[1:], strict=False))


def test_best_fit_takes_the_tightest_sequence():
    assert token_matrix.pack_lengths([5, 7, 3, 5, 10], 10) == [[4], [1, 2], [0, 3]]


def cheapest(text, weights, fallback):
    best = [0.0] + [float("inf")] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(end):
            step = weights.get(text[start:end], fallback if end - start == 1 else float("inf"))
            best[end] = min(best[end], best[start] + step)
    return best[-1]


def test_pieces_take_the_cheapest_path_and_decode_back(docs):
    weights = {"a": 3.0, "b": 4.0, "ab": 5.0, "aba": 6.5, "▁": 2.0, "▁a": 4.0, "ba": 6.0}
    toy = pieces.PieceTransducer({300 + i: item for i, item in enumerate(weights.items())}, list(range(256)))
    words = ["▁abab", "▁aabba", "baba", "▁cab", "▁é"]
    ids, counts = toy.encode_words(words)
    cost = {300 + i: w for i, w in enumerate(weights.values())}
    for word, part in zip(words, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        plain = word.replace("é", "c")
        spent = sum(cost.get(int(i), toy.fallback) for i in part) - toy.fallback * ("é" in word)
        assert spent == pytest.approx(cheapest(plain, weights, toy.fallback))
    found = pieces.encode_documents(docs(list(enumerate(TEXTS)))).collect()
    assert all(r.restored and r.n_ids == len(r.ids) for r in found) and len(found) == len(TEXTS)


def test_pieces_are_the_models_own(docs, data_root):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    texts = [*TEXTS, "ARE!! Unbelievable tokenizations", "aaaaaaaaaaa", "x\n\nnaïve\t—  “q”", "\n", "▁x ", "日本語 🙂 <0x0A> </s>"]
    found = {r.doc_id: r.ids for r in pieces.encode_documents(docs(list(enumerate(texts)))).collect()}
    assert [found[i] for i in range(len(texts))] == [model.encode(t or "") for t in texts]
    table = docs([]).sparkSession.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    expected = sorted((r.doc_id, model.encode(r.text or "")) for r in table.collect())
    assert sorted((r.doc_id, r.ids) for r in pieces.encode_documents(table).collect()) == expected


@pytest.mark.parametrize("size", [2, 3, 4, 5, 8, 9, 12, 16, 24, 64, 384])
def test_vectors_at_the_limit_share_a_cap(size):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 10_000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    cosine = rng.uniform(0.98, 0.985, (10_000, 1))
    filters = vector_links.CapFilters(size)
    x, y = filters.caps(a), filters.caps(cosine * a + np.sqrt(1 - cosine**2) * b)
    assert (x[:, :, None] == y[:, None, :]).any(axis=(1, 2)).mean() > (0.999 if size >= 64 else 0.99)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(12, 24))
    vectors = np.concatenate([base[i % 12] + rng.normal(size=24) * 0.12 * (i % 3) for i in range(240)]).reshape(-1, 24)
    rows = [(i, v.astype("f4").tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(900, rows[0][1], 0), (901, None, 0), (902, [0.0] * 24, 0), (903, [float("nan")] * 24, 0), (904, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: r for r in vector_links.link_vectors(table).collect()}
    assert len(found) == len(rows)
    good = [(i, np.array(v) / np.linalg.norm(v), lab) for i, v, lab in rows[:241]]
    near = {i: {j for j, w, b in good if j != i and a == b and v @ w >= 0.98} for i, v, a in good}
    assert {i: found[i].n_links for i in near} == {i: len(n) for i, n in near.items()}
    least = {i: i for i in near}
    for _ in near:
        least = {i: min([least[i], *(least[j] for j in near[i])]) for i in near}
    assert {i: found[i].component_id for i in near} == least
    assert all(found[i].n_links == 0 and found[i].kept for i in (901, 902, 903, 904))
