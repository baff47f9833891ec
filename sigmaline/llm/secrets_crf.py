"""Secrets in text: fixed patterns, and a linear-chain conditional random field.

The patterns find passwords and keys named as such, access key ids and long
hexadecimal strings. The random field finds secrets of other makes. It tags
tokens as the beginning or inside of a secret or as outside, from a token's
shape, the words around it and figures of the whole text, and is decoded by
Viterbi. It learns from the patterns' own finds and from generated values of many
alphabets, lengths and prefixes, but sees shapes and neighbours only, never which
pattern matched or how a value was made.

Short tokens and ordinary words (letters alone, in ordinary case) are outside,
unless a word such as "password" or an assignment mark stands before them. A
chain of tags therefore ends at every other ordinary word, and decoding each
stretch of tokens by itself gives the best tags of the whole text.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_right

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmaline.llm.textmap import bounded_sample, map_texts, replace_texts

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
FEATURES = 1 << 14

# Texts that the random field is fitted on at most (about; see bounded_sample).
TRAINING_ROWS = 30_000

# The kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "token")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=.~-]{8,}")
# A value that is named as a credential, or that is assigned to anything.
_CREDENTIAL = (r"(?:pass(?:word|wd|phrase|code|wort)?|pwd?|pin|kennwort|contraseña|clave|mot\x20de\x20passe|secret|token|credentials?"
               r"|(?:api|access|private|secret)[_\x20-]?key)")
_VALUE = re.compile(rf"""(?:(?<![^\W_])(?P<name>{_CREDENTIAL})["']?(?:\x20*[:=]|\x20+(?:is|ist|es|est)(?=\x20)|(?=\x20))|[:=])\x20*["']?(?=([A-Za-z0-9+/_.~-][A-Za-z0-9+/_=.~-]*))""", re.I)
_NAMED = re.compile(rf"""(?<![^\W_]){_CREDENTIAL}["']?(\x20*[:=]|\x20+(?:is|ist|es|est)(?=\x20)|(?=\x20))\x20*["']?$""", re.I)

# Invented lines that show the random field named values of every make, and ordinary words in like places.
_PRACTICE = [f"{before}{name}{mark}{value}" for before in ("", "the ") for name in ("password", "secret", "token", "passwd", "api_key")
             for mark in (": ", "=", " = ", ":")
             for value in ("swordfish", "hunter2", "letmein", "Sunshine", "dragon77", "correcthorse", "qwerty", "Winter2020", "monkey", "blue-lagoon", "TROMBONE", "no", "yes", "none")]
_PRACTICE += [f"{name}{mark}{value}" for name in ("title", "note", "colour", "x", "Name", "result", "see") for mark in (": ", " = ", ":")
              for value in ("swordfish", "part2", "summer", "Sunshine", "value77", "everything", "letter", "monkey", "TROMBONE", "no", "12")]
_PRACTICE += [f"the {name} {value}" for name in ("password", "secret", "token", "passwd", "pin") for value in ("for", "garden", "must", "policy", "between", "number", "manager", "Service")]

# Generated lines with unusual tokens, half of them secrets.
PRACTICE_LINES = 6_000
_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ALPHABETS = {
    "lower": _LOWER + _DIGITS, "upper": _UPPER + _DIGITS, "hexadecimal": _DIGITS + "abcdef", "capital hexadecimal": _DIGITS + "ABCDEF",
    "mixed": _LOWER + _UPPER + _DIGITS, "base64": _LOWER + _UPPER + _DIGITS + "+/", "url": _LOWER + _UPPER + _DIGITS + "-_",
}


def made_up_secret(rng: random.Random) -> str:
    """A random value as services issue them: a few letters as a prefix or none, then one part or some with dots."""
    alphabet = ALPHABETS[rng.choice(sorted(ALPHABETS))]

    def part(low: int, high: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(low, high)))

    if rng.random() < 0.12:
        return ".".join(part(16, 60) for _ in range(3))
    prefix = "".join(rng.choices(rng.choice((_LOWER, _UPPER)), k=rng.randint(2, 5))) + rng.choice("_-")
    if rng.random() < 0.3:
        prefix += rng.choice(("live", "test", "prod", part(8, 12))) + rng.choice("_-")
    return rng.choice(("", prefix)) + part(20, 64)


def made_up_name(rng: random.Random) -> str:
    """A long token that is no secret: a path, address, identifier, number or date, from words that can be spoken."""
    def word() -> str:
        begins = ("b", "c", "d", "f", "g", "h", "k", "l", "m", "n", "p", "r", "s", "t", "v", "w", "z", "sch", "st", "tr", "pf", "th", "fl", "br")
        return "".join(rng.choice(begins) + rng.choice(("a", "e", "i", "o", "u", "er", "an", "in", "on", "ing", "est", "aft", "amp", "ight")) for _ in range(rng.randint(1, 4)))

    def number(low: int, high: int) -> str:
        return "".join(rng.choices(_DIGITS, k=rng.randint(low, high)))

    words = [word() for _ in range(rng.randint(2, 6))]
    group = [number(3, 4) for _ in range(rng.randint(2, 4))]
    return rng.choice((
        lambda: "/".join(words), lambda: "/" + "/".join(words) + rng.choice((".txt", ".html", ".py", "/", "")), lambda: "//www." + ".".join(words[:2]) + "/" + "/".join(words[2:]),
        lambda: "_".join(words), lambda: "-".join(words), lambda: ".".join(words), lambda: "".join(w.title() for w in words), lambda: words[0] + "".join(w.title() for w in words[1:]),
        lambda: words[0] + "".join(w.title() for w in words[1:]) + number(1, 3), lambda: "".join(words).title() + number(1, 4),
        lambda: "".join(rng.choices(_UPPER, k=2)) + number(12, 26), lambda: "-".join(words) + "-" + number(1, 6), lambda: words[0] + number(1, 4), lambda: words[0].upper() + "-" + number(3, 8), lambda: "".join(words) + word() + word(),
        lambda: "-".join("".join(rng.choices(ALPHABETS["hexadecimal"], k=k)) for k in (8, 4, 4, 4, 12)), lambda: number(8, 19), lambda: "-".join(group), lambda: ".".join(group), lambda: f"20{number(2, 2)}-{number(2, 2)}-{number(2, 2)}", lambda: f"{words[0]}.{words[1]}{number(1, 3)}",
        lambda: f"{words[0].upper()}_{words[1].upper()}", lambda: "=" * rng.randint(8, 40), lambda: "-" * rng.randint(8, 40), lambda: f"v{number(1, 2)}.{number(1, 2)}.{number(1, 3)}-{words[0]}",
    ))()


def _generated(secret=made_up_secret) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Lines with the places of their secrets."""
    rng, lines = random.Random(17), []
    for _ in range(PRACTICE_LINES):
        before = " ".join(rng.choices(("see", "the", "for", "my", "and", "with", "of", "is", "here", "use", "then"), k=3)) + rng.choice((" ", " ", ": ", " = ", ' "', " ("))
        hidden = rng.random() < 0.5
        value = secret(rng) if hidden else made_up_name(rng)
        lines.append((f"{before}{value}{rng.choice((' ', ' ', '.', chr(34), ')'))} and more", [(len(before), len(before) + len(value), "token")] if hidden else []))
    return lines


_BEFORE = re.compile(r"([A-Za-z]{0,20})([^A-Za-z0-9]{0,4})$")
_AFTER = re.compile(r"[^A-Za-z0-9]{0,2}")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the patterns' matches, in order; kinds may overlap."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _is_ordinary(word: str) -> bool:
    return len(word) < 8 or word.isalpha() and len(word) < 24 and (word.islower() or word.isupper() or word.istitle())


def _chains(text: str) -> list[list[tuple[int, int]]]:
    """Stretches of tokens that may be secrets, at most three characters apart."""
    starts = {}
    for m in _TOKEN.finditer(text):
        word = m[0].rstrip(".=-")
        if not _is_ordinary(word):
            starts[m.start() + len(word)] = m.start()
    for m in _VALUE.finditer(text):
        end = m.end() + len(m[2].rstrip(".=-"))
        # In "pw=abc" the value alone is the token; a long one has a shape that shows also with its name.
        if end > m.end() and (m["name"] and end - m.end() < 16 or end not in starts):
            starts[end] = m.end()
    chains: list[list[tuple[int, int]]] = []
    for end, start in sorted(starts.items()):
        if chains and start - chains[-1][-1][1] <= 3:
            if start >= chains[-1][-1][1]:
                chains[-1].append((start, end))
        else:
            chains.append([(start, end)])
    return chains


_CONSONANTS = re.compile("[bcdfghjklmnpqrstvwxz]+", re.I)
_SEPARATOR = re.compile("[^A-Za-z0-9]+")
_KINDS = str.maketrans(_LOWER + _UPPER + _DIGITS, "a" * 26 + "A" * 26 + "0" * 10)


def _randomness(word: str) -> list[str]:
    """How the longest part between separators differs from words and numbers."""
    part = max(_SEPARATOR.split(word), key=len)
    kinds = part.translate(_KINDS)
    # A capital before small letters begins a word.
    turns = sum(a != b for a, b in zip(kinds, kinds[1:])) - len(re.findall("Aa", kinds))
    size = min(len(part) // 6, 6)
    hard = max(map(len, _CONSONANTS.findall(part)), default=0)
    letters = sum(c != "0" for c in kinds)
    vowels = sum(part.lower().count(c) for c in "aeiouy")
    return [f"part {size} turns {min(10, 20 * turns // max(len(part), 1))}", f"part {size} hard {min(hard, 8)}",
            f"part {size} vowels {10 * vowels // max(letters, 1)}", f"part {size} letters {10 * letters // max(len(part), 1)} turns {min(turns, 6)}"]


def _shape(word: str) -> list[str]:
    n = len(word)
    digits = sum(c.isdigit() for c in word)
    upper = sum(c.isupper() for c in word)
    lower = sum(c.islower() for c in word)
    classes = f"{digits > 0:d}{upper > 0:d}{lower > 0:d}{digits + upper + lower < n:d}"
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(word, word[1:]))
    return [*_randomness(word), f"classes {classes}", f"length {min(n // 4, 12)} {classes}", f"digits {10 * digits // n} {classes}",
            f"changes {min(9, 12 * changes // n)}", f"different {10 * len(set(word)) // min(n, 36)}",
            f"dots {min(word.count('.'), 4)}", f"hexadecimal {all(c in '0123456789abcdef' for c in word)}"]


def _features(text: str, chain: list[tuple[int, int]], file: list[str]) -> np.ndarray:
    rows = []
    for start, end in chain:
        word, mark = _BEFORE.search(text[max(0, start - 24):start]).groups()
        named = _NAMED.search(text[max(0, start - 40):start])
        names = [*_shape(text[start:end]), f"word before {word.lower()}", f"mark before {mark.strip()}",
                 f"mark after {_AFTER.match(text, end)[0].strip()}", *file]
        if _is_ordinary(text[start:end]) or named and end - start < 16:
            # What people choose as passwords has no shape of its own: it is judged by its name, with weights apart.
            names = [f"value {named and named[1].strip()} {end - start >= 6} {x}" for x in names]
        rows.append([zlib.crc32(x.encode()) % FEATURES for x in names])
    return np.array(rows)


def _file_figures(text: str, chains: list) -> list[str]:
    """Figures of the whole text: how many unusual tokens it has, and whether it looks like code."""
    tokens = sum(map(len, chains))
    return [f"tokens {min(tokens.bit_length(), 8)}", f"code {text.count('{') + text.count(';') > len(text) // 200}"]


class SecretTagger:
    """The random field: weights per tag and feature, and per pair of tags."""

    def __init__(self):
        self.weights = np.zeros((FEATURES, 3))
        self.moves = np.zeros((3, 3))
        self.first = np.zeros(3)

    def _allowed(self) -> tuple[np.ndarray, np.ndarray]:
        moves, first = self.moves.copy(), self.first.copy()
        moves[OUTSIDE, INSIDE] = first[INSIDE] = -1e9
        return first, moves

    def fit(self, chains: list[tuple[np.ndarray, np.ndarray]], passes: int = 8, rate: float = 0.2, decay: float = 1e-3,
            transitions: bool = True) -> SecretTagger:
        """Raise the likelihood of the given tags, by forward and backward sums over each chain.

        Without ``transitions`` only the weights of features change, not those of tags and pairs of tags.
        """
        random = np.random.default_rng(7)
        kept = self.moves.copy(), self.first.copy()
        for step in range(passes):
            for k in random.permutation(len(chains)):
                names, tags = chains[k]
                first, moves = self._allowed()
                local = self.weights[names].sum(axis=1)
                ahead, behind = np.zeros_like(local), np.zeros_like(local)
                ahead[0] = first + local[0]
                for t in range(1, len(local)):
                    ahead[t] = local[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + moves, axis=0)
                for t in range(len(local) - 2, -1, -1):
                    behind[t] = np.logaddexp.reduce(moves + local[t + 1] + behind[t + 1], axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                change = -np.exp(ahead + behind - total)
                pull = rate / (1 + step)
                self.first += pull * change[0]
                self.first[tags[0]] += pull
                for t in range(1, len(local)):
                    self.moves -= pull * np.exp(ahead[t - 1][:, None] + moves + local[t] + behind[t] - total)
                    self.moves[tags[t - 1], tags[t]] += pull
                change[np.arange(len(tags)), tags] += 1
                np.add.at(self.weights, names, pull * (change[:, None, :] - decay * self.weights[names]))
                if not transitions:
                    self.moves, self.first = kept[0].copy(), kept[1].copy()
        return self

    def tags(self, names: np.ndarray) -> list[int]:
        """The likeliest tags of a chain, by Viterbi."""
        first, moves = self._allowed()
        local = self.weights[names].sum(axis=1)
        best, back = first + local[0], []
        for t in range(1, len(local)):
            reached = best[:, None] + moves
            back.append(reached.argmax(axis=0))
            best = reached.max(axis=0) + local[t]
        path = [int(best.argmax())]
        for came in reversed(back):
            path.append(int(came[path[-1]]))
        return path[::-1]

    def spans(self, text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
        """Secrets that overlap none of ``known``."""
        chains = _chains(text)
        if not chains:
            return []
        covers = _covers(known)
        file, found = _file_figures(text, chains), []
        for chain in chains:
            for (start, end), tag in zip(chain, self.tags(_features(text, chain, file))):
                if tag == BEGIN:
                    found.append([start, end])
                elif tag == INSIDE:
                    found[-1][1] = end
        return [(a, b, "token") for a, b in found if _cover(covers, a, b) is None]


def _covers(known: list[tuple[int, int, str]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that spans in order cover together."""
    starts, ends = [], []
    for start, end, _ in known:
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _cover(covers: tuple[list[int], list[int]], start: int, end: int) -> int | None:
    """The first stretch that has characters in common with a token."""
    i = bisect_right(covers[1], start)
    return i if i < len(covers[0]) and covers[0][i] < end else None


def find_secrets(text: str | None, tagger: SecretTagger) -> list[tuple[int, int, str]]:
    """All secrets of a text (null: none), in order."""
    known = pattern_spans(text or "")
    return sorted(known + tagger.spans(text or "", known), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _lessons(text: str, known: list[tuple[int, int, str]] | None = None) -> tuple[list, list]:
    """Features and tags of a text's chains; the secrets are the patterns' finds unless given."""
    covers, chains = _covers(pattern_spans(text) if known is None else known), _chains(text)
    file, names, tags = _file_figures(text, chains), [], []
    for chain in chains:
        names.append(_features(text, chain, file).tolist())
        inside = [_cover(covers, a, b) for a, b in chain]
        tags.append([OUTSIDE if i is None else INSIDE if t and inside[t - 1] == i else BEGIN for t, i in enumerate(inside)])
    return names, tags


def fit_tagger(docs: DataFrame, training_rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text") -> SecretTagger:
    """Fit on the patterns' finds in about ``training_rows`` texts at most.

    Tasks compute the features; the driver receives those of the sample's
    unusual tokens alone. A few invented lines are learned besides, so that a
    named value counts as a secret also where the texts hold none.
    """
    def make():
        def work(texts):
            both = [_lessons(t or "") for t in texts]
            return [[n for n, _ in both], [t for _, t in both]]
        return work

    found = map_texts(bounded_sample(docs.select(key, text), training_rows, key), make, "names array<array<array<int>>>, tags array<array<int>>", key, text)
    rows = found.where("size(tags) > 0").select(F.explode(F.arrays_zip("names", "tags")).alias("x")).select("x.*")
    # Many chains are alike; one of each kind, in a fixed order, is enough.
    chains = sorted({(tuple(map(tuple, r["names"])), tuple(r["tags"])) for r in rows.distinct().toLocalIterator()})
    return train_tagger(chains)


def train_tagger(chains: list[tuple], secret=made_up_secret) -> SecretTagger:
    """Fit on chains of texts and on generated lines; ``secret`` makes the values that those hide."""
    generated = [lesson for line, known in _generated(secret) for lesson in zip(*_lessons(line, known))]
    practice = [lesson for line in _PRACTICE for lesson in zip(*_lessons(line))]
    tagger = SecretTagger().fit([(np.array(n), np.array(t)) for n, t in [*chains, *generated]])
    return tagger.fit([(np.array(n), np.array(t)) for n, t in practice], transitions=False)


def scan_secrets(docs: DataFrame, tagger: SecretTagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, secrets`` for every row: an array of ``start, end, kind`` in characters, end exclusive.

    Kinds are ``assign``, ``access`` and ``hex`` for the patterns and ``token``
    for what the random field adds. A null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def make():
        return lambda texts: [[[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t, shared.value)] for t in texts]]

    return map_texts(docs, make, "secrets array<struct<start:long,end:long,kind:string>>", key, text)


def redact(text: str, spans: list[tuple[int, int, str]], mask: str = "[secret]") -> str:
    """The text with each run of overlapping spans replaced by ``mask``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, tagger: SecretTagger, text: str = "text") -> DataFrame:
    """``docs`` with every secret masked in its text; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    return replace_texts(docs, lambda: lambda texts: [None if t is None else redact(t, find_secrets(t, shared.value)) for t in texts], text)
