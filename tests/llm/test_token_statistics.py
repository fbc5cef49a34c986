"""Hash trees, token alignment and token counts against brute force.  All texts are made up for the test."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle
from tidemark.llm.alignment import align_tokenizers
from tidemark.llm.merge_dropout import piece_file
from tidemark.llm.merkle import merkle_manifest
from tidemark.llm.token_counts import byte_tokenizer_file, count_tokens
from tidemark.llm.tokens import byte_characters

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, block string"
TEXTS = ["The cat sat on the mat.", "The  cat\n\n sat\t on ", None, "", " ", "   x", "a<|endoftext|>b <|endoftext|>", "it's 'tis we'LL", "漢字 かな" * 40,
         "a▁b c", "naïve café é ½ 😀", "\x00 \x85\xa0　end", "x" * 5000, " " * 5000 + "y", "one two three " * 100_000]


@pytest.fixture(scope="module")
def rows():
    made = [(i, None if i % 5 == 0 else f"src{i % 3}", "en", None if t is None else len(t), t, "extra", None) for i, t in enumerate(TEXTS * 2)]
    return [*made, made[3], (None, "src1", None, 1, "no id\n", "extra", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def in_order(found):
    return sorted(map(tuple, found), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i:i + 3])) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    found = []
    for nodes in tree[:-1]:
        first = at - at % 3
        found.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])))
        at //= 3
    return found


def checked(rows) -> list[tuple]:
    """The manifest from whole trees in memory, for a copy whose texts lost their line breaks."""
    sources = defaultdict(list)
    for doc_id, source, lang, n_chars, text, *_ in rows:
        now = text and text.replace("\n", "")
        sources[source].append((doc_id is not None, doc_id or 0, leaf(doc_id, source, lang, n_chars, text), leaf(doc_id, source, lang, n_chars, now)))
    names = sorted(sources, key=lambda s: (s is not None, s or ""))
    trees = {s: levels([n[2] for n in sorted(sources[s])]) for s in names}
    top, found = levels([trees[s][-1][0] for s in names]), []
    for k, s in enumerate(names):
        for at, (has_id, doc_id, node, folded) in enumerate(sorted(sources[s])):
            path = siblings(trees[s], at) + siblings(top, k)
            for left, right in path:
                folded = sha(left + folded + right)
            found.append((doc_id if has_id else None, node, trees[s][-1][0], top[-1][0], sha("".join(a + b for a, b in path)), folded, folded == top[-1][0]))
    return found


@pytest.mark.parametrize("levels_at_once", [7, 1])
def test_manifest_proofs_and_folded_roots(spark, docs, rows, monkeypatch, levels_at_once):
    if levels_at_once != merkle.LEVELS:  # several steps for small trees; workers read the module's own value
        monkeypatch.setattr(merkle, "LEVELS", levels_at_once)
        monkeypatch.setattr(merkle, "BLOCK_NODES", 3 ** levels_at_once)
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(merkle)
    try:
        found = merkle_manifest(docs, F.replace("text", F.lit("\n"), F.lit(""))).collect()
    finally:
        if levels_at_once == 1:
            cloudpickle.unregister_pickle_by_value(merkle)
    assert in_order(found) == in_order(checked(rows))
    if levels_at_once == 7:
        assert merkle_manifest(docs).where("NOT verified").count() == 0
        assert merkle_manifest(docs.limit(0)).count() == 0


def test_token_counts_are_the_librarys(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(byte_tokenizer_file())
    expected = [(r[0], len((r[4] or "").encode()), len(library.encode(r[4] or "", add_special_tokens=False).ids)) for r in rows]
    assert in_order(count_tokens(docs, byte_tokenizer_file()).collect()) == in_order(expected)
    assert count_tokens(docs.limit(0), byte_tokenizer_file()).count() == 0


def test_alignment_against_every_overlap(docs, rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(byte_tokenizer_file()), SentencePieceProcessor(model_file=piece_file())
    a.encode_special_tokens = True
    byte_of = {c: k for k, c in enumerate(byte_characters())}

    def spans(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
        found, at = [], 0
        for i, told in tokens:
            found.append((i, at, at + len(told)))
            at += len(told)
        return found

    told, links = [], Counter()
    for doc_id, *_, text, _, _ in rows:
        of_a = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids] if text else []
        of_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (of_a, of_b)):
            told.append((doc_id, 0, 0, [], [], ""))
            continue
        of_a, of_b, mine, first = spans(of_a), spans(of_b), [], 0
        for i, begin, end in of_a:
            while of_b[first][2] <= begin:
                first += 1
            at = first
            while at < len(of_b) and of_b[at][1] < end:
                mine.append((i, of_b[at][0]))
                at += 1
        groups, cuts = defaultdict(lambda: ([], [])), sorted({s[2] for s in of_a} & {s[2] for s in of_b})
        for side, tokens in enumerate((of_a, of_b)):
            at = 0
            for i, _, end in tokens:
                while cuts[at] < end:
                    at += 1
                groups[at][side].append(str(i))
        links.update(mine)
        told.append((doc_id, len(of_a), len(of_b), groups, mine, sha(";".join(f"{','.join(groups[k][0])}|{','.join(groups[k][1])}" for k in range(len(cuts))))))
    most = defaultdict(int)
    for (_, piece), n in links.items():
        most[piece] = max(most[piece], n)
    expected = [(doc_id, n_a, n_b, len(groups), len(mine), sum(links[x] == most[x[1]] for x in mine), sum(links[x] for x in mine), digest)
                for doc_id, n_a, n_b, groups, mine, digest in told]
    found = align_tokenizers(docs, byte_tokenizer_file(), piece_file())
    assert in_order(found.documents.collect()) == in_order(expected)
    assert {(r.a, r.b): r.links for r in found.pairs.collect()} == dict(links)


def test_alignment_moves_bitmaps_once(docs):
    found = align_tokenizers(docs, byte_tokenizer_file(), piece_file()).documents
    plan = found._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "bits#" in line]
    assert len(scans) == 1
    bits = re.search(r"bits#\d+", scans[0]).group()
    joined = plan[plan.index("Join"):]
    assert bits not in joined
