"""Each operator against a brute-force version or an exact round trip. All texts are made up."""

import hashlib
import itertools
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sigmaline.llm import chat_tree, factorisation, fmindex, language_bloom, packing, pii, secrets_crf, simhash, toxicity, vectors_pq

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
DDL = "doc_id long, text string, score string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def words(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs(spark, texts):
    """Rows with a column whose name clashes with a result's."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DDL)


def lowest_reachable(ids, near):
    low = np.array(ids)
    while True:
        new = np.array([low[near[i]].min() for i in range(len(low))])
        if (new == low).all():
            return low.tolist()
        low = new


def test_packing_gives_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = ["", None, "Élan, vital!! x'sb 12.5", "İstanbul ΑΣ. 漢字 가", words(1, 3000), "a  b\n\n\tc"]
    rows = packing.pack_documents(docs(spark, texts), path, 64).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        mine = [r for r in rows if r.doc_id == i]
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist() == expected
        assert all(r.length & (r.length - 1) == 0 and r.length <= 64 and r.doc_tokens == len(expected) for r in mine)
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_simhash_groups_equal_all_pairs(spark):
    base = words(2, 300).split()
    texts = [" ".join(base[:k] + ["other"] + base[k + 1:]) for k in range(0, 300, 5)] + [words(s, 40) for s in range(60)] + [None, "", " ", "one", "one"]
    rows = simhash.near_duplicate_groups(docs(spark, texts)).orderBy("doc_id").collect()
    bits = np.array([r.bits for r in rows]).astype(np.uint64)
    assert [r.component_id for r in rows] == lowest_reachable(range(len(texts)), np.bitwise_count(bits[:, None] ^ bits) <= 3)
    assert bits[texts.index(None)] == 0


def test_gray_index_finds_all_near_pairs():
    random_bits = np.random.default_rng(3).integers(0, 2**63, 300, np.uint64)
    bits = np.concatenate([random_bits, *(random_bits ^ np.uint64(1 << k) for k in (0, 17, 63))])
    bits = np.unique(bits)[np.argsort(simhash.gray_rank(np.unique(bits)))]
    i, j = simhash.near_pairs(bits, bits, 3)
    assert set(zip(i.tolist(), j.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= 3))))


def test_pipeline_keeps_one_row_of_each_group_whatever_its_id(spark, tmp_path):
    rows = [(None, words(1, 60)), (None, words(2, 60)), (7, words(3, 60)), (7, words(3, 60)), (7, words(4, 60)), (None, words(3, 60)), (5, words(5, 60)), (6, words(5, 60))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, table, "")
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[2], rows[4], rows[6]], key=str)
    spark.createDataFrame([(1, words(1, 60)), (2, words(4, 60))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_contaminated(spark, table, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([r for k, r in enumerate(rows) if k not in (0, 4)], key=str)


def test_benchmark_hits_equal_plain_search(spark):
    items = [(1, words(5, 20)), (2, words(6, 13)), (3, "rho sigma"), (4, ""), (5, None), (None, words(7, 14)), (1, words(5, 20))]
    texts = [words(8, 50) + " " + words(5, 20) + ", " + words(6, 13), words(5, 20).upper() * 2, None, "", "rho", "Rho; sigma rho-sigma", words(7, 14)]
    found = fmindex.benchmark_hits(docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    for row, text in zip(found, texts):
        said, hit, names = fmindex.words_of(text), set(), set()
        for item, phrase in items:
            wanted = fmindex.words_of(phrase)
            for k in range(max(1, len(wanted) - 12) if wanted else 0):
                window = wanted[k:k + 13]
                for a in range(len(said) - len(window) + 1):
                    if said[a:a + len(window)] == window:
                        hit |= set(range(a, a + len(window)))
                        names |= {str(item)} - {"None"}
        assert (row.n_words, row.n_hit, row["items"]) == (len(said), len(hit), sorted(names))
        assert sum(len(fmindex.words_of(text[s.start:s.end])) for s in row.removal_spans) == len(hit)


def test_vector_links_equal_all_cosines(spark):
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(size=(40, 8)), np.ones((30, 8)) + rng.normal(scale=0.15, size=(30, 8))]).astype(np.float32)
    points = np.concatenate([points, points[-5:]])
    rows = [(i, [float(x) for x in p], i % 2) for i, p in enumerate(points)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, rows[-1][1], None), (904, [1.0], 1), (905, [None] * 8, 1)]
    found = {r.vec_id: r for r in vectors_pq.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.arange(len(points))[:, None] % 2 == np.arange(len(points)) % 2) | np.eye(len(points), dtype=bool)
    assert [found[i].n_links for i in range(len(points))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(points))] == lowest_reachable(range(len(points)), near)
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, *_ in odd)


def test_conversations_come_back_from_the_tree(spark):
    said = "</s>[INST] <|end|> <\\|x|> ok [/INST]"
    rows = [(1, 0, "user", "hello"), (1, 1, "assistant", said), (2, 0, "user", "hello"), (2, 1, "assistant", said), (2, 2, "user", None),
            (3, 0, "user", "hello"), (3, 1, "assistant", "ünder"), (4, 1, None, "x"), (4, 1, None, "x"), (None, 0, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    found = {r.conv_id: r for r in chat_tree.conversation_digests(turns, path).collect()}
    for key in {r[0] for r in rows}:
        mine = [(r or "", t or "") for k, _, r, t in rows if k == key]
        assert found[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert found[key].loss_sha256 == hashlib.sha256("".join(t for r, t in mine if r == "assistant").encode()).hexdigest()
    nodes, _ = chat_tree.build_tree(turns, path)
    spans = sorted((n.start, n.end) for n in nodes.where("not repeated").collect())
    assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_tree_lets_each_conversation_attend_to_its_own_turns(spark):
    # Made-up turns of few kinds, so that conversations share beginnings of any length.
    rng = random.Random(5)
    rows = [(c, n, "assistant" if n % 2 else "user", rng.choice(["yes", "no, never", "maybe"])) for c in range(150) for n in range(rng.randint(1, 6))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that the tree comes in several parts
    try:
        nodes, ends = chat_tree.build_tree(turns, os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = nodes.collect()
    sequence = {n.start: n for n in stored if not n.repeated}
    assert len(sequence) == len({tuple(r[2:] for r in rows if r[0] == c)[:k] for c in range(150) for k in range(1, 7) if k <= sum(r[0] == c for r in rows)})
    assert len(stored) > len(sequence)
    tokens = [t for start in sorted(sequence) for t in sequence[start].tokens]
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    last = {n.node: n for n in stored if n.node and not n.repeated}
    for conversation, node in ends.collect():
        end = last[node]
        seen = [t for a, b in end.attends for t in tokens[a:b]]
        assert len(seen) == end.position
        said = tokenizer.decode([*seen, *end.tokens], skip_special_tokens=False)
        assert chat_tree.read_turns(said) == [r[2:] for r in rows if r[0] == conversation]


@pytest.mark.parametrize("text, kind, seen", [
    ("write ann dot lee at mail dot com now", "email", "ann dot lee at mail dot com"),
    ("ann (at) mail.org", "email", "ann (at) mail.org"), ("аnn@mail.org", "email", "аnn@mail.org"),
    ("call plus one four one five five five five two six seven one", "phone", "plus one four one five five five five two six seven one"),
    ("10 dot 0 dot 0 dot 7", "ip", "10 dot 0 dot 0 dot 7")])
def test_disguised_data_is_found_in_the_source(text, kind, seen):
    plain, disguised = pii.personal_data(text)
    assert [(k, text[a:b]) for k, a, b in [*plain, *disguised] if text[a:b] == seen] == [(kind, seen)]


# Made-up addresses.
@pytest.mark.parametrize("seen", [
    *(f"ann at mail dot {x}" for x in "nl it ch ca jp co com".split()), "ann at example.com", "ann.lee at mail.nl", "info at mail dot it", "ann arroba mail.es"])
def test_addresses_disguised_by_bare_words(seen):
    for text in (seen, f"write to {seen}, please"):
        plain, disguised = pii.personal_data(text)
        assert [(k, text[a:b]) for k, a, b in [*plain, *disguised]] == [("email", seen)]


@pytest.mark.parametrize("text", [
    "at this point in time", "we arrived at this point it was late", "look at the dot in the middle", "look at red dot in it", "email us at example.com",
    "more info at example.com", "an architect at example.com", "it is hosted at example.com", "we met ann at home.It rained", "the water at boiling point is hot"])
def test_at_in_ordinary_prose(text):
    assert pii.personal_data(text) == ([], [])


@pytest.mark.parametrize("text", [
    "(at) " + "-" * 1_000_000, "(at) [dot] " + "a" * 1_000_000, "(at) " + "a-." * 300_000, "one (at) " + "a@-" * 300_000, "(dot) @ " + "1" * 1_000_000])
def test_long_runs_take_little_time(text):
    start = time.perf_counter()
    pii.personal_data(text)
    assert time.perf_counter() - start < 20


def test_long_words_take_little_time():
    model = toxicity.ToxicityModel(np.ones(toxicity.CELLS, np.int64), {"clown": 0.9}, 0.0)
    start = time.perf_counter()
    model.score("sooo " + "ab" * 500_000)
    assert time.perf_counter() - start < 20


def test_ordinary_text_holds_no_personal_data():
    for text in (None, "", "meet me at noon, the dot on it", "un un un un un un un un un", "version 1.2.3", "300.1.1.1"):
        assert pii.personal_data(text) == ([], [])


def test_secrets_by_pattern_and_by_shape(spark):
    rng = random.Random(9)
    made = lambda n, of: "".join(rng.choices(of, k=n))  # invented credentials
    texts = [f"{words(i, 9)} password={made(18, '0123456789abcdef')} {words(i, 5)} AKIA{made(16, 'ABCDEFGHIJ234567')} end 4111111111111111 on 2024-05-06" for i in range(60)]
    tagger = secrets_crf.fit_tagger(docs(spark, texts))
    text = "my key " + "ghp_" + made(36, "0123456789abcdefABCDEF") + " ok"
    found = secrets_crf.find_secrets(text, tagger)
    assert secrets_crf.redact(text, found) == "my key [secret] ok"
    assert secrets_crf.find_secrets(None, tagger) == [] == secrets_crf.find_secrets("plain words and 4111111111111111", tagger)


def test_short_and_plain_secrets_that_are_named(spark):
    rng = random.Random(11)
    # Invented credentials.
    texts = [f"{words(i, 9)} token = \"{''.join(rng.choices('0123456789abcdef', k=32))}\" {words(i, 5)} note: {words(i, 2)}; x = {i}" for i in range(60)]
    tagger = secrets_crf.fit_tagger(docs(spark, texts))
    for text, masked in (("pw: hunter2", "pw: [secret]"), ("my passphrase: swordfish, ok", "my passphrase: [secret], ok"), ("pw=hunter2", "pw=[secret]"),
                         ("Passwort: Sonnenblume.", "Passwort: [secret]."), ("title: swordfish", None), ("the secret garden", None),
                         ("x = 5; name = value2", None), ("the password for everyone", None)):
        assert secrets_crf.redact(text, secrets_crf.find_secrets(text, tagger)) == (masked or text)


# Made-up values in the manner of several services; none of them is what the tagger learns from.
MAKES = {
    "prefix and letters": lambda made: "ghp_" + made(36, "mixed"), "numbered parts": lambda made: f"xoxb-{made(12, 'digits')}-{made(12, 'digits')}-{made(24, 'mixed')}",
    "two prefixes": lambda made: "sk_live_" + made(24, "mixed"), "three parts": lambda made: f"eyJ{made(33, 'mixed')}.eyJ{made(60, 'mixed')}.{made(43, 'url')}",
    "base64": lambda made: made(40, "base64"), "capitals": lambda made: made(32, "upper"),
}


@pytest.fixture(scope="module")
def tagger():
    return secrets_crf.train_tagger([])


@pytest.mark.parametrize("make", sorted(MAKES))
def test_secrets_of_new_makes_are_found(tagger, make):
    rng = random.Random(make)
    alphabets = secrets_crf.ALPHABETS | {"digits": "0123456789"}
    values = [MAKES[make](lambda n, of: "".join(rng.choices(alphabets[of], k=n))) for _ in range(100)]
    masked = [secrets_crf.redact(text := f"notes of monday {v} and the rest", secrets_crf.find_secrets(text, tagger)) for v in values]
    assert masked.count("notes of monday [secret] and the rest") >= 90


@pytest.mark.parametrize("left_out", sorted(secrets_crf.ALPHABETS))
def test_secrets_of_an_alphabet_that_was_never_shown(left_out):
    def others(rng):
        while True:
            value = secrets_crf.made_up_secret(rng)
            if not set(value[-20:]) <= set(secrets_crf.ALPHABETS[left_out]) or set(secrets_crf.ALPHABETS[left_out]) > set("0123456789abcdefABCDEF"):
                return value

    tagger, rng = secrets_crf.train_tagger([], others), random.Random(3)
    texts = [f"see {''.join(rng.choices(secrets_crf.ALPHABETS[left_out], k=36))} there" for _ in range(50)]
    assert sum(bool(secrets_crf.find_secrets(t, tagger)) for t in texts) >= 45


@pytest.mark.parametrize("text", [
    "see https://www.example.com/blog/2024/05/how-to-bake-bread.html now", "path /usr/local/lib/python3.11/site-packages/numpy/core.py",
    "order CF-2701-000123 and 550e8400-e29b-41d4-a716-446655440000 done", "call getUserNameFromDatabase2 or HTTP_RESPONSE_CODE_404",
    "iban DE89370400440532013000 ok", "ISBN 978-3-16-148410-0", "feature/JIRA-1234-fix-login", "ann.lee1987@mail.example.org",
    "Donaudampfschifffahrtsgesellschaft2024", "doi 10.1000/xyz123.456", "at 2024-05-06T10:00:00.000Z"])
def test_ordinary_names_and_numbers_are_no_secrets(tagger, text):
    assert secrets_crf.find_secrets(text, tagger) == []


def test_viterbi_finds_the_best_of_all_tag_paths(tagger):
    rng = np.random.default_rng(4)
    first, moves = tagger._allowed()
    for size in (1, 2, 3, 5):
        names = rng.integers(0, secrets_crf.FEATURES, (size, 12))
        local = tagger.weights[names].sum(axis=1)

        def worth(path):
            return first[path[0]] + sum(local[t, tag] for t, tag in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))

        assert worth(tagger.tags(names)) == pytest.approx(max(map(worth, itertools.product(range(3), repeat=size))))


def test_many_hashes_take_time_in_proportion(tagger):
    def took(hashes):
        text, start = " ".join(f"{k:032x}" for k in range(hashes)), time.perf_counter()
        assert len(secrets_crf.find_secrets(text, tagger)) == hashes
        return time.perf_counter() - start

    took(1_000)
    assert took(32_000) < 3 * 4 * took(8_000)


def labelled(spark, good, bad, label):
    texts = [t for pair in zip(good, bad) for t in pair]
    return docs(spark, texts), spark.createDataFrame([(i, 1 - i % 2) for i in range(len(texts))], f"doc_id long, {label} int")


def test_quality_on_held_out_texts(spark):
    rows, labels = labelled(spark, [words(i, 60) for i in range(120)], [words(i, 60).upper().replace(" ", "!! ") for i in range(120)], "quality")
    model = factorisation.fit_quality(rows, labels.where("doc_id < 160"))
    scores = {r.doc_id: r.score for r in factorisation.score_quality(rows, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 0) for i in range(160, 240)]) > 0.95
    assert factorisation.keep_good(docs(spark, [None, "", words(1, 60)]), model, 0.0).count() == 3


def test_pair_sum_equals_all_pairs():
    model = factorisation.FactorisationMachine(6, rank=3)
    index, value = np.array([0, 2, 5]), np.array([0.5, 1.0, 2.0])
    pairs = sum(model.vectors[index[a]] @ model.vectors[index[b]] * value[a] * value[b] for a in range(3) for b in range(a))
    assert model.raw([(index, value)])[0] == pytest.approx(pairs, rel=1e-4)


def test_disguised_insults(spark):
    rows, labels = labelled(spark, [f"{words(i, 20)} clown {words(i, 5)}" for i in range(40)], [words(i, 25) for i in range(40)], "toxic")
    found, otherwise = toxicity.learn_words(rows, labels)
    model = toxicity.ToxicityModel(toxicity.count_characters(rows), found, otherwise)
    assert set(found) == {"clown"}
    for text in ("clown", "a cl0wn", "c l o w n", "c.l.o.w.n", "clooown"):
        assert model.score(text) > 0.5, text
    assert max(map(model.score, (None, "", words(3, 50)))) < 0.5


@pytest.fixture(scope="module")
def insult_model(spark):
    """A model that knows a few made-up marks of toxic texts."""
    bad = ["clown", "idiot", "hate", "garbage", "bitch"]
    rows = docs(spark, [f"{words(i, 20)} {bad[i % 5]} I saw a {words(i, 5)}" for i in range(200)])
    return toxicity.ToxicityModel(toxicity.count_characters(rows), dict.fromkeys(bad, 0.9), 0.0)


# Made-up disguises, each with the word behind it.
@pytest.mark.parametrize("text, word", [
    ("you idio7", "idiot"), ("I hat3 it", "hate"), ("such garbag3.", "garbage"), ("!diot", "idiot"), ("(|diot!)", "idiot"), ("8itch", "bitch"),
    ("h4t3!!1", "hate"), ("1d1ot!", "idiot"), ("cl*wn", "clown")])
def test_signs_for_letters_anywhere_in_a_word(insult_model, text, word):
    assert insult_model.restored(text) == {word}


# Made-up disguises with other words beside them.
@pytest.mark.parametrize("text, found", [
    ("a c l o w n", {"clown"}), ("I c l o w n", {"clown"}), ("c l o w n  i d i o t", {"clown", "idiot"}), ("c.l.o.w.n i.d.1.o.t", {"clown", "idiot"}),
    ("a ! d i o t", {"idiot"}), ("clown-1diot", {"idiot"})])
def test_words_side_by_side_in_spaced_out_text(insult_model, text, found):
    assert insult_model.restored(text) >= found


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(9)
    rows = []
    for width, count in ((4, 60), (5, 30), (1, 3)):
        rows += [(len(rows) + k, p.tolist(), 0) for k, p in enumerate(rng.normal(size=(count, width)) * 0.2 + 1)]
    found = {r.vec_id: r for r in vectors_pq.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    for i, p, _ in rows:
        cosines = {j: np.dot(p, q) / np.linalg.norm(p) / np.linalg.norm(q) for j, q, _ in rows if len(q) == len(p) and j != i}
        assert found[i].n_links == sum(c >= 0.98 for c in cosines.values())
    assert [found[i].component_id for i in (90, 91, 92)] == [90] * 3


def test_languages_on_held_out_texts(spark):
    tongues = {"xx": "tala mira sono vela".split(), "yy": "krug brant schol dwerf".split()}
    rows = [(i, " ".join(random.Random(i).choices(tongues[k], k=12)), k) for i, k in enumerate(["xx", "yy"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language_bloom.fit_filters(table.where("doc_id < 80"))
    found = {r.doc_id: r.language for r in language_bloom.identify_languages(table, filters).collect()}
    assert all(found[i] == k for i, _, k in rows)
    assert filters.identify([None, "", "12 !"])[0] == ["und"] * 3


def test_empty_tables(spark):
    none = docs(spark, ["x"]).where("doc_id < 0")
    assert simhash.near_duplicate_groups(none).count() == 0
    assert fmindex.benchmark_hits(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert packing.pack_documents(none, os.path.join(TOKENIZERS, "word_bpe_49k.json")).count() == 0
    assert secrets_crf.scan_secrets(none, secrets_crf.fit_tagger(none)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert factorisation.score_quality(none, factorisation.fit_quality(none, labels)).count() == 0
    assert toxicity.learn_words(none, labels) == ({}, 0.0) and toxicity.count_characters(none).sum() >= 0
    assert language_bloom.identify_languages(none, language_bloom.fit_filters(none.withColumn("lang", F.lit("xx")))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors_pq.near_vectors(vectors).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_tree.conversation_digests(turns, os.path.join(TOKENIZERS, "byte_bpe_50k.json")).count() == 0
