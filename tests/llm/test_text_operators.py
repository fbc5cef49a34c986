"""Text operators against brute force, exact round trips and odd rows.  All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from array import array

import numpy as np
import pytest

from tidemark.llm import embedding_dedup as embeddings
from tidemark.llm import ngram_join as ngrams
from tidemark.llm.embedding_dedup import embedding_dedup, near_pairs
from tidemark.llm.exact_dedup import exact_dedup
from tidemark.llm.language import best_paths, fit_languages, label_languages
from tidemark.llm.merge_dropout import PieceCoder, decode_pieces, encode_pieces, piece_file
from tidemark.llm.ngram_join import ngram_join
from tidemark.llm.packing import BestFit, pack_documents
from tidemark.llm.sharding import interleave_shards
from tidemark.llm.token_files import pack, read_token_file, unpack, write_token_file
from tidemark.llm.tokens import TextEncoder, tokenizer_file
from tidemark.llm.toxicity import fit_toxicity, score_toxicity
from tidemark.session import run_dir

SCHEMA = "doc_id long, text string, source string, score int, place int, lang string"
WORDS = [a + b for a in ("ka", "mo", "ti", "ru", "se", "lo", "vi") for b in ("ran", "del", "sk", "pon", "ty", "m", "ge")]


def made_texts(n: int = 120, seed: int = 3) -> list[str | None]:
    """Random texts, edited and exact copies, and odd ones."""
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", "  \n\t ", "one", "one", "One two", "a b c d e", "A  b\nc d e", "ß İ Σ 漢字 😀 x\x85y", "word " * 30_000]
    while len(texts) < n:
        text = [draw.choice(WORDS) for _ in range(draw.choice((4, 7, 20, 60, 200)))]
        texts.append(" ".join(text))
        for _ in range(draw.randrange(4)):
            copy = list(text)
            for _ in range(draw.randrange(1 + len(text) // 25)):
                copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            texts.append("  ".join(copy))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, 2, "en") for i, t in enumerate(made_texts())]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA)  # the last row is there twice


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def near_groups(texts: dict[int, str]) -> dict[int, int]:
    """The smallest id that links reach from each text, by comparing all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and sets[j] and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates_in_chains_that_drift_from_their_centre(spark):
    draw, text, texts = random.Random(5), [f"w{k}" for k in range(150)], {}
    for i in draw.sample(range(80), 80):
        text[draw.randrange(150)] = f"new{i}"
        if i % 11 == 0:  # some steps are too large for a link
            text[:60:4] = [f"gap{i}-{k}" for k in range(15)]
        texts[i] = " ".join(text)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = near_groups(texts)
    assert 1 < len(set(want.values())) < 20
    for block_texts, crowd in ((3, 2), (2048, 64)):
        assert {r.doc_id: r.component_id for r in ngram_join(docs, block_texts=block_texts, crowd=crowd).collect()} == want


@pytest.mark.parametrize(("block_texts", "crowd", "task_shingles"), [(2048, 64, 1 << 24), (2, 1, 1 << 24), (2048, 64, 200)])
def test_near_duplicates_equal_brute_force(spark, docs, texts, block_texts, crowd, task_shingles, monkeypatch):
    monkeypatch.setattr(ngrams, "GROUP_SHINGLES", task_shingles)
    monkeypatch.setattr(ngrams, "BLOCK_SHINGLES", task_shingles)
    sets, group = {i: shingles(t) for i, t in texts.items()}, near_groups(texts)
    found = ngram_join(docs, block_texts=block_texts, crowd=crowd).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in texts}
    assert ngram_join(empty(spark)).count() == 0


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_documents_without_words_do_not_stop_the_search(spark, broadcast):
    words = [f"w{i}" for i in range(40)]
    texts = {1: "", 2: " ".join(words), 3: None, 4: " ".join([*words, "more"]), 5: " \t "}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = ngram_join(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {1: (0, 1), 2: (36, 2), 3: (0, 3), 4: (37, 2), 5: (0, 5)}


@pytest.mark.parametrize("piece_rows", [10_000, 1])
def test_exact_duplicates_equal_brute_force(spark, docs, texts, piece_rows):
    plain = {i: re.sub(r"[ \x09-\x0D]+", " ", t) for i, t in texts.items()}
    all_rows = [plain[r.doc_id] for r in docs.collect()]
    found = exact_dedup(docs, piece_rows).collect()
    assert len(found) == docs.count()
    for r in found:
        same = [i for i, t in plain.items() if t == plain[r.doc_id]]
        assert (r.keep_id, r.group_size) == (min(same), all_rows.count(plain[r.doc_id]))
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    assert sum(r.kept for r in found) >= len(set(plain.values()))
    assert exact_dedup(empty(spark)).count() == 0


def test_embeddings_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    centers = draw.normal(size=(12, 16))
    vectors = [(centers[i % 12] + draw.normal(scale=0.15, size=16)).tolist() for i in range(300)] + [[1.0] * 16] * 5
    rows = [(i, v, i % 2, 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 1, 0), (901, [0.0] * 16, 1, 0), (902, [float("nan")] * 16, 1, 0), (903, [1.0] * 16, None, 0), (904, [1.0], 1, 0), (905, [], 1, 0)]
    schema = "vec_id long, embedding array<float>, label int, links int"
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.arange(len(vectors)) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in embedding_dedup(spark.createDataFrame(rows, schema), shard_vectors=60, block_queries=70).collect()}
    assert [found[i].n_links for i in range(len(vectors))] == linked.sum(1).tolist()
    component = np.arange(len(vectors))
    for _ in vectors:  # the smallest id that links reach
        component = np.where(linked, component, component[:, None]).min(1)
    assert [found[i].component_id for i in range(len(vectors))] == component.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))
    assert embedding_dedup(spark.createDataFrame([], schema)).count() == 0


def test_a_large_group_does_not_hide_missed_links_of_small_ones(monkeypatch):
    draw, crowd = np.random.default_rng(1), 900
    centres = np.append(np.zeros(crowd, int), 1 + np.arange(2100) // 2)
    vectors = draw.normal(size=(1051, 64))[centres] + 0.05 * draw.normal(size=(3000, 64))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)

    class ShortSighted:
        """Finds the nearest, but with a narrow beam only the query itself outside the large group."""

        def __init__(self, vectors, seed):
            self.vectors = vectors

        def search(self, queries, beam):
            likeness = queries @ self.vectors.T
            nodes = np.argsort(-likeness, axis=1)[:, :beam]
            likeness = np.take_along_axis(likeness, nodes, 1)
            if beam < 48:
                likeness[nodes[:, 0] >= crowd, 1:] = -np.inf
            return nodes, likeness

    monkeypatch.setattr(embeddings, "SmallWorld", ShortSighted)
    found = sum(len(row) for row, _ in near_pairs(vectors, vectors, np.arange(3000), 0.93))
    assert found == crowd**2 + 2100 * 2


def test_the_audit_goes_on_until_it_has_met_links(monkeypatch):
    """One query in 256 has a link, which the search misses with a narrow beam."""
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(4000, 64))
    vectors[:8] = vectors[8:16] + 0.05 * draw.normal(size=(8, 64))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)

    class SelfOnly:
        def __init__(self, vectors, seed):
            self.vectors = vectors

        def search(self, queries, beam):
            likeness = queries @ self.vectors.T
            order = np.argsort(-likeness, axis=1)[:, :beam]
            found = np.take_along_axis(likeness, order, 1)
            if beam < 100:  # nothing but the query itself
                found[:, 1:] = -1
            return order, found

    monkeypatch.setattr(embeddings, "SmallWorld", SelfOnly)
    found = sum(len(row) for row, _ in near_pairs(vectors, vectors, np.arange(4000), 0.93))
    assert found == 4000 + 16


def test_ids_are_the_librarys(texts):
    encoder = TextEncoder(tokenizer_file())
    for text in [*texts.values(), "It's I'LL <|endoftext|> x<|startoftext|>y", "é ½ × ª 12", "'s''t", "a\x00b \x1c\x85c", "naïve’s e\u0301 İŞ ΑΣ",
                 "没有空格的长句子" * 5000, "x" * 50_000, "é!" * 3000 + " " * 3000 + "end"]:
        assert list(array("I", encoder.encode(text))) == encoder.whole.encode(text, add_special_tokens=False).ids


def test_token_file_round_trip(spark, docs, texts):
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7], np.uint32)
    control, data = map(b"".join, zip(*pack(ranks, np.array([3, 0, 5])), strict=True))
    assert unpack(control, data, np.array([3, 0, 5])).tolist() == ranks.tolist()
    encoder, folder = TextEncoder(tokenizer_file()), run_dir(spark, "test-tokens")
    write_token_file(docs, folder, tokenizer_file(), 2)
    found, start = sorted(read_token_file(spark, folder).collect(), key=lambda r: r.start), 0
    assert [r.doc_id for r in found] == sorted(r.doc_id for r in docs.collect())
    for r in found:
        assert (r.start, bytes(r.ids)) == (start, encoder.encode(texts[r.doc_id]) + b"\2\0\0\0")
        start += r.n_tokens
    write_token_file(empty(spark), folder := run_dir(spark, "test-tokens"), tokenizer_file(), 2)
    assert read_token_file(spark, folder).count() == 0


def test_packing_places_every_token_once(spark, docs, texts):
    encoder, pieces = TextEncoder(tokenizer_file()), pack_documents(docs, tokenizer_file(), 1, room=512).collect()
    for doc_id in list(texts)[:-1]:
        ids, at = encoder.encode(texts[doc_id]) + b"\1\0\0\0", 0
        for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece):
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[4 * at:4 * (at + p.length)])
            at += p.length
        assert 4 * at == len(ids)
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 512
    assert pack_documents(empty(spark), tokenizer_file(), 1).count() == 0


def test_best_fit_takes_the_tightest_and_closes_the_fullest():
    packer = BestFit(10, 2)
    assert [packer.place(n) for n in (6, 7, 3, 5)] == [(0, 0), (1, 0), (1, 7), (2, 0)]
    packer.place(8)  # a third open sequence: the fullest, this one, closes
    assert packer.place(2) == (0, 6)


def test_shards_hold_the_mixture(spark, docs):
    found = interleave_shards(docs, 7, cell_rows=5).collect()
    sizes = [sorted(r.slot for r in found if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    for source in {r.source for r in found}:
        held = [sum(r.source == source for r in found if r.shard == s) for s in range(7)]
        assert max(held) - min(held) <= 2
    assert interleave_shards(empty(spark), 7).count() == 0


def test_pieces_decode_to_the_text(spark, docs, texts):
    from sentencepiece import SentencePieceProcessor

    library, plain = SentencePieceProcessor(model_file=piece_file()), PieceCoder(piece_file(), 0)
    assert all(list(array("I", plain.encode(t))) == library.encode(t) for t in texts.values())
    found = decode_pieces(encode_pieces(docs, piece_file(), 0.3), piece_file()).collect()
    assert len(found) == docs.count() and all(r.decoded == r.text for r in found)
    coder = PieceCoder(piece_file(), 0.3)
    assert coder.encode("some longer words", 0) != coder.encode("some longer words", 1)
    assert coder.decode(coder.encode(" a ▁ b  ")) == " a ▁ b  "


def test_every_occurrence_of_a_word_is_cut_anew():
    from sentencepiece import SentencePieceProcessor

    coder, n = PieceCoder(piece_file(), 0.1), 300
    assert len({coder.encode("internationally", i) for i in range(n)}) > 10
    one = coder.encode("internationally " * n, 1)
    assert one == coder.encode("internationally " * n, 1)
    cuts = " ".join(coder.texts[i].decode().replace(" ", "|") for i in array("I", one)).split("|")
    assert len(set(cuts)) > 10
    library, plain = SentencePieceProcessor(model_file=piece_file()), PieceCoder(piece_file(), 0)
    for text in ("ab" * 200 + " c", *(" " * k + "x" + " " * (k // 2) + "y" for k in range(40))):
        assert list(array("I", plain.encode(text))) == library.encode(text)


def test_toxic_sentences_are_found_from_document_labels(spark):
    draw = random.Random(5)
    def text(bad: bool) -> str:
        sentences = [" ".join(draw.choice(WORDS) for _ in range(6)) for _ in range(8)]
        if bad:
            sentences[draw.randrange(8)] += " zorgbad"
        return ". ".join(sentences)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(table, fit_toxicity(table, labels)).collect()}
    assert all((found[i].score >= 0.5) == bool(y) for i, _, y in rows if i >= 300)
    assert all("zorgbad" in s for r in found.values() for s in r.toxic_sentences)
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    assert [r.score < 0.5 for r in score_toxicity(odd, fit_toxicity(table, labels)).collect()] == [True] * 3
    assert score_toxicity(odd, fit_toxicity(odd, labels.where("false"))).count() == 3


def test_languages_and_their_spans(spark):
    made = {"xx": ("korro", "makko", "rokka", "ommaro"), "yy": ("sithil", "elish", "hithe", "lisseth")}
    draw = random.Random(2)
    text = lambda lang, n: " ".join(draw.choice(made[lang]) for _ in range(n))
    rows = [(i, text(lang, 40), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(1, text("xx", 30) + ". " + text("yy", 60)), (2, None), (3, "12 ... 😀"), (4, ""), (5, text("yy", 5))]
    found = {r.doc_id: r for r in label_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert [tuple(s) for s in found[1].spans] == [("xx", 0, 30), ("yy", 30, 60)]
    assert [found[i].lang_pred for i in range(1, 6)] == ["yy", "und", "und", "und", "yy"]


def test_lockstep_viterbi_equals_one_text_at_a_time():
    draw = np.random.default_rng(0)
    sizes = np.array([5, 0, 9, 1, 9])
    first, scores = np.append(0, np.cumsum(sizes)), draw.normal(size=(24, 3)).astype(np.float32)
    path = best_paths(scores, first, 1.0)
    for a, b in zip(first[:-1], first[1:], strict=True):
        ways = [[k] for k in range(3)] if b > a else []
        value = lambda w: sum(scores[a + t, k] for t, k in enumerate(w)) - sum(x != y for x, y in zip(w, w[1:], strict=False))
        for _ in range(a + 1, b):
            ways = [max(([*w, k] for w in ways), key=value) for k in range(3)]
        if ways:
            assert value(path[a:b].tolist()) == pytest.approx(max(map(value, ways)), abs=1e-4)


def test_more_languages_than_a_byte_numbers():
    scores = np.zeros((4, 200), np.float32)
    scores[:, 150] = 1
    assert best_paths(scores, np.array([0, 4]), 1.0).tolist() == [150] * 4


def test_length_alone_is_not_toxic(spark):
    # Made-up sentences; "zark" stands for an insult.
    good, bad = "The ship left the old harbour early. ", "You zark of a sailor. "
    texts = [(i, good * (1 + i % 9) + (bad if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.drop("text"))
    long = spark.createDataFrame([(1, good * 20_000), (2, good * 20_000 + bad), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(long, model).collect()}
    assert scores[1] < 0.5 <= scores[2] and scores[3] == 0
