"""What the jobs over stored tables return, against plain Python on tables with odd rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sigmaline.llm import jobs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15),
}
SECRET = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def plain_spans(patterns, text):
    return {kind: [m.span() for m in re.finditer(pattern, text) if fits(m)] for kind, (pattern, fits) in patterns.items()}


def test_personal_data(spark, odd, texts):
    rows = jobs.personal_data_spans(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = plain_spans(PERSONAL, texts[r.doc_id])
        assert [r[f"n_{kind}"] for kind in PERSONAL] == [len(spans) for spans in found.values()]
        listed = [f"{kind}:{a}:{b}" for kind, spans in found.items() for a, b in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_secrets(spark, odd, texts):
    for r in jobs.secret_spans(spark, odd).collect():
        found = plain_spans(SECRET, texts[r.doc_id])
        assert [r[f"n_{kind}"] for kind in SECRET] == [len(spans) for spans in found.values()]
        order = sorted((a, list(SECRET).index(kind), b, kind) for kind, spans in found.items() for a, b in spans)
        listed = [f"{kind}:{a}:{b}" for a, _, b, kind in order]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_packed_documents(spark, odd, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = {}, {}
    for r in jobs.packed_documents(spark, odd).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for key, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[key], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0


@pytest.mark.parametrize("job, folds, held, threshold", [(jobs.quality_scores, 5, 0, 0.3), (jobs.toxicity_scores, 5, 0, 0.5), (jobs.languages, 4, 2, None)])
def test_scores(spark, odd, texts, job, folds, held, threshold):
    rows = job(spark, odd).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held)
        assert 0 <= r.score <= 1
        if threshold is not None:
            assert r.predicted == (r.score >= threshold)
        else:
            assert (r.lang_pred == "und") == (not any(map(str.isalpha, texts[r.doc_id])))
