"""Spelling variants, token files and the conversation trie against plain versions. All texts are made up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sigmaline.llm import conversation_trie, jobs, spelling, token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TURNS_DDL = "conv_id long, turn long, role string, text string, n_convs string"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straßen straßen STRAßEN", "Éclairs éclairs", "don't stop_words x12words", None, "", "a" * 30_000 + " " + "a" * 30_000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r.word: r.n for r in spelling.count_words(docs, min_letters=5, min_count=1).collect()}
    assert found == {"straßen": 3, "Éclairs": 1, "éclairs": 1, "words": 2, "a" * 30_000: 2}


@pytest.mark.parametrize("cell_words", [20_000, 40])
def test_variants_equal_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    rng = random.Random(2)
    words = {"".join(rng.choices("abcé", k=rng.randint(3, 7))) for _ in range(700)}
    # Equal letters in any order cannot be cut apart.
    words |= {"".join(rng.sample("abcdefgh", 8)) for _ in range(300)} | {"x" * 300, "x" * 299}
    n = {w: int(10 ** rng.uniform(0, 4)) for w in words}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 10 * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(spark.createDataFrame(list(n.items()), "word string, n long")).collect()}
    assert found == {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in words}
    assert any(root(w) != form[w] for w in form)


def token_rows(texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows, at = [], 0
    for key, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        rows.append((key, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    return rows


def test_token_files_hold_every_document_in_order(spark, tmp_dir):
    rng = random.Random(1)
    texts = [(None, "no id"), *((i, rng.choice(["some words, more", "x", "", None, "Ünï cödé 漢字 😀", "long " * 20_000])) for i in range(-5, 300)), (301, "same"), (301, "same")]
    shuffled = rng.sample(texts, len(texts))
    docs = spark.createDataFrame([(*r, "x") for r in shuffled], "doc_id long, text string, start string").repartition(5)
    token_files.write_token_files(docs, TOKENIZER, f"{tmp_dir}/files")
    found = token_files.checksums(token_files.read_token_files(spark, f"{tmp_dir}/files"))
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[1]) == token_rows(texts)


def test_token_files_have_indexes_and_bloom_filters(spark, tmp_dir):
    docs = spark.range(0, 40_000, 2).select(F.col("id").alias("doc_id"), F.lit("a few words").alias("text"))
    token_files.write_token_files(docs.coalesce(1), TOKENIZER, f"{tmp_dir}/files")
    one = token_files.read_token_files(spark, f"{tmp_dir}/files").where("doc_id = 20000")
    assert [(r.doc_id, r.start, r.n_tokens) for r in one.collect()] == [(20_000, 40_000, 4)]
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,20000)" in one._jdf.queryExecution().toString()
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    stored = [f for f in spark.read.orc(f"{tmp_dir}/files/tokens").inputFiles()]
    reader = jvm.org.apache.orc.OrcFile.createReader(jvm.org.apache.hadoop.fs.Path(stored[0]), jvm.org.apache.orc.OrcFile.readerOptions(conf))
    assert reader.getRowIndexStride() == token_files.INDEX_ROWS and reader.getStripes().size() >= 1
    with open(stored[0].removeprefix("file:"), "rb") as file:
        assert file.read(3) == b"ORC"
    # A number that no document has lies within the range of ids, so only the Bloom filters can rule it out.
    absent = spark.read.orc(f"{tmp_dir}/files/tokens").where("doc_id = 20001")
    absent.collect()
    metrics = absent._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    assert metrics.apply("numOutputRows").value() < 20_000 // 4


def test_empty_tables(spark, tmp_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, TOKENIZER, f"{tmp_dir}/files")
    assert token_files.checksums(token_files.read_token_files(spark, f"{tmp_dir}/files")).count() == 0
    assert spelling.group_variants(spelling.count_words(docs)).count() == 0
    assert conversation_trie.prefix_trie(spark.createDataFrame([], TURNS_DDL)).count() == 0


def plain_trie(conversations):
    """The trie's rows from a dictionary of every beginning."""
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[conversations[c][:depth]].append(c)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        below = children[node]
        leaves[node] = sum(leaves[k] for k in below) or 1
        words = len(re.findall("[^\x20\x09-\x0d]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in below)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below), leaves[node], saved[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BLOCK", 50)
    monkeypatch.setattr(conversation_trie, "FAMILIES", 3)
    rng = random.Random(8)
    rows = [(c, rng.choice([None, n]) if rng.random() < 0.1 else n, rng.choice([None, "user", "assistant"]) if c % 5 else "user",
             rng.choice(["yes", "no  never\n", None, "per haps"])) for c in range(-3, 200) for n in range(rng.randint(1, 5))]
    rows += [(9_000 + c, n, "user", "yes") for c in range(30) for n in range(3)] + [(500, n, "user", f"turn {n}") for n in range(700)] + [(None, 1, "user", "lost")]
    rows += rows[:20]
    conversations = defaultdict(list)
    for c, turn, role, text in rows:
        conversations[c].append((turn is not None, turn or 0, role or "", text or ""))
    conversations = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in conversations.items() if c is not None} | {777: (), 778: ()}
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS_DDL)
    found = conversation_trie.prefix_trie(turns, spark.createDataFrame([(777,), (778,), (None,), (9_000,)], "conv_id long"))
    assert Counter(map(tuple, found.collect())) == Counter(plain_trie(conversations))


def test_stored_documents_in_token_files(spark, data_root):
    tables = os.path.join(data_root, "odd")
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    found = jobs.token_archive(spark, tables)
    assert sorted(map(tuple, found.collect())) == token_rows(sorted((tuple(r) for r in documents), key=lambda r: r[0]))
