"""Vector search, token alignment and conversation tries against plain versions. All inputs are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthclose.llm import conversation_trie, nearest_vectors, token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "a", "The  same words\r\nagain;\r", "The  same words\r\nagain;\r", "\n\té漢字 🙂\x00 <|endoftext|>", "a \N{LOWER ONE EIGHTH BLOCK} b", "words of a long text, 1234 " * 9_000]


def test_fixed_point_steps(spark):
    vectors = [[0.5, -0.001], [None], [float("nan")], [float("inf")], [1e30], [], None]
    rows = spark.createDataFrame(list(enumerate(vectors)), "i int, v array<float>").select("i", nearest_vectors.fixed_point(F.col("v")).alias("v"))
    assert [row.v for row in rows.orderBy("i").collect()] == [[128, -1], None, None, None, None, [], None]


@pytest.mark.parametrize("spread", [0, 3])
def test_greatest_products(spark, spread):
    generator = np.random.default_rng(7)
    table = generator.integers(-9, 10, (700, 12)) * generator.integers(1, spread + 2, (700, 1))
    table[100:140] = table[100]  # copies, so that scores tie
    rows = [(i, row) for i, row in enumerate(table.tolist())]
    vectors = spark.createDataFrame([*rows, rows[3], (None, rows[0][1]), (999, None)], "vec_id long, vector array<int>").withColumn("length", F.lit("x"))
    found = nearest_vectors.greatest_products(vectors, vectors.where("vec_id % 50 = 0"), k=4).collect()
    want = []
    for query in range(0, 700, 50):
        scores = table @ table[query]
        best = sorted((i for i in range(700) if i != query), key=lambda i: (-scores[i], i))[:4]
        want += [(query, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [2]), (2, [3, 4])], "vec_id long, vector array<int>")
    assert sorted(map(tuple, nearest_vectors.greatest_products(vectors, vectors).collect())) == [(1, 1, 2, 6), (2, 1, 1, 6)]
    assert nearest_vectors.greatest_products(vectors.limit(0), vectors.limit(0)).count() == 0


def plain_alignment(texts: list[str | None]) -> dict[int, tuple]:
    byte_level, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    spelled = token_alignment.byte_level_tokenizer(open(FILES[0], encoding="utf-8").read()).spelled
    links, rows = [], []
    for text in texts:
        a = byte_level.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        b_bytes = [bytes([int(pieces.IdToPiece(i)[1:-1], 16)]) if pieces.IsByte(i) else pieces.IdToPiece(i).replace(token_alignment.SPACE, " ").encode() for i in b]
        if b"".join(b_bytes) != f" {text}".encode():
            a = b = b_bytes = []
        a_ends = {end: i + 1 for i, end in enumerate(np.cumsum([len(spelled[i]) for i in a]).tolist())}
        groups, found, at = [], [], (0, 0)
        for i, end in enumerate(np.cumsum([len(piece) for piece in b_bytes]).tolist(), 1):
            if end in a_ends:
                groups.append("|".join(",".join(map(str, ids)) for ids in (a[at[0] : a_ends[end]], b[at[1] : i])))
                at = a_ends[end], i
                found.append((a[at[0] - 1], b[i - 1]))
        links.append(found)
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    counts = Counter(link for found in links for link in found)
    most = defaultdict(int)
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    best = [sum(counts[link] == most[link[1]] for link in found) for found in links]
    return {i: (*row[:3], len(links[i]), best[i], sum(counts[link] for link in links[i]), row[3]) for i, row in enumerate(rows)}


def test_aligned_tokens(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").withColumn("row", F.lit(1)).withColumn("pairs", F.lit(2))
    found = token_alignment.align_documents(docs, *FILES)
    assert {row[0]: tuple(row)[1:] for row in found.collect()} == plain_alignment(TEXTS)
    assert token_alignment.align_documents(docs.limit(0), *FILES).count() == 0


@pytest.mark.parametrize("work", [1, 2, 3, 7, 1000])
def test_pieces_of_a_merge_give_the_whole(work):
    generator = np.random.default_rng(work)
    for _ in range(50):
        a, b = (np.unique(np.append(generator.integers(1, 40, generator.integers(0, 30)), 40)) for _ in range(2))
        found = token_alignment.merged_overlaps(a, b, work)
        ends = sorted({*a.tolist(), *b.tolist()})
        want = [(np.searchsorted(a, end), np.searchsorted(b, end), end in a and end in b) for end in ends]
        assert list(zip(found.a.tolist(), found.b.tolist(), found.closed.tolist())) == want


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(len(more) == len(other) + 1 and more[:-1] == other for more in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_conversation_trie(spark):
    generator = np.random.default_rng(5)
    conversations = {i: [("user", f"t{j}" * (1 + j)) for j in generator.integers(0, 3, generator.integers(1, 6))] for i in range(200)}
    conversations |= {500: [("user", "alone"), ("bot", ""), ("", "é🙂")], 501: [], 502: []}
    turns = [(i, None if at == 0 else at, role or None, text or None, 1) for i, found in conversations.items() for at, (role, text) in enumerate(found)]
    table = spark.createDataFrame([*turns, (None, 1, "user", "no conversation", 1)], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert sorted(map(tuple, conversation_trie.prefix_trie(table, ids).collect()), key=str) == plain_trie(conversations)
    assert conversation_trie.prefix_trie(table.limit(0)).count() == 0
    assert [row.n_leaves for row in conversation_trie.prefix_trie(table.limit(0), ids).collect()] == [1]
