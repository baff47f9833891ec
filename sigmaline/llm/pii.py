"""Personal data in text, disguised or not, with exact places in the source.

Fixed patterns find addresses, numbers and cards written plainly. For the
rest, two transducers rewrite the text: the first turns look-alike characters
into the ASCII they imitate and drops invisible ones, the second turns spelled
digits and disguised "at" and "dot" into the characters they stand for. Each
keeps, for every character it writes, where that came from. The patterns run
again on the result, and their spans are carried back to the source.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
from pyspark.sql import DataFrame

from sigmaline.llm.textmap import map_texts

KINDS = ("email", "ip", "card", "phone")

# A run that no "@" and domain follow is passed over whole: none of its ends could match either.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# Cyrillic and Greek letters drawn like Latin ones, each above the letter it imitates.
_DRAWN = "аеорсухіјѕԁһАВЕКМНОРСТХοΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
_LATIN = "aeopcyxijsdhABEKMHOPCTXoABEZHIKMNOPTYX"
_INVISIBLE = "­​‌‍⁠﻿"
_UNUSUAL = re.compile("[ ­Ͱ-ԯ٠-٩۰-۹०-९ -⁯⁰-₟−①-⑳。﹐-﹯﻿！-～\U0001d7ce-\U0001d7ff]")

# Digits as spoken in English, German, French and Spanish.
_SPOKEN = {word: str(value) for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve")
    for value, word in enumerate(words.split())} | {"oh": "0"}
_SPOKEN_WORD = "(?:" + "|".join(sorted(_SPOKEN, key=len, reverse=True)) + ")"
_SPOKEN_RUN = re.compile(rf"(?<!\w)(?:plus[ -]+)?(?:{_SPOKEN_WORD}|[0-9]+)(?:[ ,.-]{{1,2}}(?:{_SPOKEN_WORD}|[0-9]+)){{6,}}(?!\w)", re.I)
_SPOKEN_PART = re.compile(r"[^\W\d]+|[0-9]+")

# Different digits that a spelled number must have: fewer are mostly an article said again and again.
_DIFFERENT_DIGITS = 3

_AT = r"(?:\s*[\[({<]\s*(?:at|@|a|arroba|arobase)\s*[\])}>]\s*|\s+(?:at|arroba|arobase)\s+|\s+@\s+)"
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.|punkt|punto|point)\s*[\])}>]\s*|\s+(?:dot|punkt|punto|point)\s+)"
_NAME = r"[A-Za-z0-9_%+-]++"
_ADDRESS = re.compile(
    rf"(?<![\w.%+-])(?:{_NAME}(?:\.|{_DOT}))*{_NAME}(?:@|{_AT})(?:[A-Za-z0-9-]++(?:\.|{_DOT}))+[A-Za-z]{{2,}}(?!\w)", re.I)
_HIDDEN_MARK = re.compile(rf"(?P<at>{_AT})|(?P<dot>{_DOT})", re.I)
_NUMBERS = re.compile(rf"(?<!\w)[0-9]{{1,3}}(?:(?:\.|{_DOT})[0-9]{{1,3}}){{3}}(?!\w)", re.I)
_DOT_WORDS = {"dot", "punkt", "punto", "point"}
_AT_WORDS = {"at", "arroba", "arobase"}

_AT_HOST = re.compile(r"\s(?:at|arroba|arobase)\s+[a-z0-9-]+\.[a-z0-9]", re.I)

# How an address ends: the codes of countries, and the generic endings.
_ENDINGS = set("""
ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch ci ck cl cm cn co
cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm
hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk
ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru
rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve
vg vi vn vu wf ws ye yt za zm zw
com org net edu gov mil int info biz name pro aero coop museum jobs mobi travel tel cat asia post example test
academy agency app art bank berlin blog business care center chat city cloud club codes community company consulting design dev digital
education email energy engineering events expert finance foundation fund games global group hamburg health help host house institute
international land law legal life link live london ltd management market marketing media money network news ngo one ong online page paris
partners photo photos press school science services shop site social software solutions space store studio support swiss systems team tech
technology tips today tools top training university vip website wien wiki work works world xyz zone
""".split())

# Endings that are also words of English prose, as in "at this point in time".
_ENDING_WORDS = set("am as at be by do in is it me my no so to us one art work works today top live help".split())

# Words that stand between "at" and "dot" or "point" in prose.
_POINTING = set("a an any each every her his its my no one our some that the their this what which your".split())

# Words before "at" that name a place on the web rather than a person there, as in "more at example.com".
_BEFORE_PLACE = set("""
i me you him her it us them he she we they this that these those one ones who which what all both none everyone everybody anyone someone
here there now then today tomorrow yesterday later again also only just even still always often already and or but not is are was were be
been being am has have had do does did can could will would shall should may might must more most less least much many further up down out
in on off over back online directly free open live available visible accessible located based hosted published posted listed found sold bought
seen made given shown held kept read written known look looks looked looking see find get go visit check start stop stay learn
work works worked working shop shops buy order orders register subscribe apply join meet met arrive arrived download downloads book browse
watch view search donate vote play log login sign signup stare point points aim laugh arrives lives sits stands stood stopped stops
site sites website websites web page pages homepage blog store stores link links url address addresses email mail phone details detail
information list lists version versions copy copies code source article articles report reports documentation docs manual guide tutorial
file files data price prices product products people person man woman men women staff employee employees engineer engineers researcher
researchers developer developers manager director editor ceo founder job position account accounts profile forum course courses event events
time times day year years part parts way place thing things example examples photo photos video videos picture pictures tickets ticket
""".split())

# Names of shared mailboxes, which are also ordinary words.
_MAILBOXES = set("info support sales help office contact team press jobs news service admin hello".split())

_MAIL_WORDS = set("mail email e-mail write contact reach address courriel adresse correo".split())
_BEFORE_NOUN = set("""a an the this that these those my your his her its our their some any no every each more further new i you he she it we they who
is are was were be been for of in on with and or""".split())


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of plainly written data, by kind and then place."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


class Rewritten:
    """A text and, for each of its characters, the source span it stands for."""

    def __init__(self, text: str, starts: np.ndarray | None = None, ends: np.ndarray | None = None):
        self.text = text
        self.starts = np.arange(len(text)) if starts is None else starts
        self.ends = self.starts + 1 if ends is None else ends

    def rewrite(self, edits: list[tuple[int, int, str]]) -> Rewritten:
        """Replace each ``text[start:end]``; what is written stands for the whole of it."""
        parts, starts, ends, at = [], [], [], 0
        for start, end, new in edits:
            parts += [self.text[at:start], new]
            starts += [self.starts[at:start], np.full(len(new), self.starts[start])]
            ends += [self.ends[at:start], np.full(len(new), self.ends[end - 1])]
            at = end
        return Rewritten("".join([*parts, self.text[at:]]), np.concatenate([*starts, self.starts[at:]]), np.concatenate([*ends, self.ends[at:]]))

    def source(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])


_IMITATED = dict(zip(_DRAWN, _LATIN)) | {c: "" for c in _INVISIBLE} | {"−": "-", "。": "."}


def _ascii(character: str) -> str:
    """What a look-alike stands for; the character itself if it imitates nothing in ASCII."""
    if character in _IMITATED:
        return _IMITATED[character]
    if unicodedata.category(character) == "Pd":
        return "-"
    digit = unicodedata.digit(character, None)
    plain = str(digit) if digit is not None else unicodedata.normalize("NFKC", character)
    return plain if plain.isascii() else character


def without_lookalikes(text: Rewritten) -> Rewritten:
    edits = [(m.start(), m.end(), _ascii(m[0])) for m in _UNUSUAL.finditer(text.text)]
    return text.rewrite([e for e in edits if e[2] != text.text[e[0]:e[1]]])


def _spoken_digits(run: str) -> str:
    plus = "+" if run[:4].lower() == "plus" else ""
    return plus + "".join(_SPOKEN.get(p.lower(), p if p.isdigit() else "") for p in _SPOKEN_PART.findall(run))


def _hints(text: str) -> tuple[bool, bool]:
    """Whether the text can hold spelled numbers, and disguised signs, at all."""
    words = set(text.lower().replace("-", " ").replace(",", " ").split())
    brackets = "(" in text or "[" in text or "{" in text or "<" in text or " @ " in text
    hidden = brackets or not _DOT_WORDS.isdisjoint(words) or not _AT_WORDS.isdisjoint(words) and _AT_HOST.search(text) is not None
    return len(_SPOKEN.keys() & words) >= _DIFFERENT_DIGITS, hidden


def _means_address(text: str, outer: re.Match, marks: list[re.Match]) -> bool:
    """Whether bare words such as "at" and "dot" disguise an address here, and are not ordinary prose."""
    ending = re.split(r"\W", outer[0])[-1]
    at = next((m for m in marks if m["at"]), None)
    dots = {m[0].strip().lower() for m in marks if m["dot"]}
    if ending.lower() not in _ENDINGS or not marks:
        return False
    if at is None or at[0].strip().lower() != "at":
        return True
    name = text[outer.start():at.start()]
    last = name.split()[-1].lower()
    pointing = re.split(r"[^\w-]", text[at.end():outer.end()])[0].lower() in _POINTING
    if dots and ending.lower() not in _ENDING_WORDS:
        return not pointing or len(ending) > 2 or ending.lower() in {"de", "fr", "es", "uk", "eu", "io"}
    before = [w.strip(":,;.!?(\"'").lower() for w in text[max(0, outer.start() - 40):outer.start()].split()[-3:]]
    mail = not _MAIL_WORDS.isdisjoint(before)
    if last in _BEFORE_PLACE or last.isdigit():
        return False
    if dots:
        return not pointing and (dots == {"dot"} or mail)
    # After a full stop that no space follows, as in "at home.It rained", a sentence begins.
    if ending.istitle():
        return False
    if mail or not name.isalpha():
        return True
    return last not in _MAILBOXES | _BEFORE_NOUN and not (before and before[-1] in _BEFORE_NOUN) and not re.search("...(?:ing|ed|tion|able|ible|ment|ly)$", last)


def without_disguises(text: Rewritten) -> tuple[Rewritten, list[tuple[int, int]]]:
    """Digits for spelled numbers, "@" and "." for their disguises; also where spelled numbers now stand."""
    edits = []
    spelled, hidden = _hints(text.text)
    if spelled:
        runs = [(m, _spoken_digits(m[0])) for m in _SPOKEN_RUN.finditer(text.text)]
        edits += [(*m.span(), new) for m, new in runs if any(map(str.isalpha, m[0])) and len(set(new) - {"+"}) >= _DIFFERENT_DIGITS]
    spoken = len(edits)
    if hidden:
        for outer in (*_ADDRESS.finditer(text.text), *_NUMBERS.finditer(text.text)):
            marks = [*_HIDDEN_MARK.finditer(text.text, *outer.span())]
            bare = all(m[0].strip().isalpha() for m in marks)
            if not bare or outer.re is _NUMBERS or _means_address(text.text, outer, marks):
                edits += [(*m.span(), "@" if m["at"] else ".") for m in marks]
    chosen, at = [], 0
    for k, edit in sorted(enumerate(edits), key=lambda e: e[1]):
        if edit[0] >= at:
            chosen.append((k < spoken, edit))
            at = edit[1]
    numbers, shift = [], 0
    for number, (start, end, new) in chosen:
        if number:
            numbers.append((start + shift, start + shift + len(new)))
        shift += len(new) - (end - start)
    return text.rewrite([e for _, e in chosen]), numbers


def personal_data(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans, and those that only the rewritten text shows; a null text has neither."""
    text = text or ""
    plain = plain_spans(text)
    unusual = not text.isascii() and _UNUSUAL.search(text)
    if not unusual and not any(_hints(text)):
        return plain, []
    clear = without_lookalikes(Rewritten(text)) if unusual else Rewritten(text)
    clear, numbers = without_disguises(clear)
    if clear.text == text:
        return plain, []
    found = plain_spans(clear.text)
    for start, end in numbers:
        digits = clear.text[start:end]
        if 9 <= len(digits.lstrip("+")) <= 15 and not any(a < end and start < b for _, a, b in found):
            found.append(("phone", start, end))
    added = {(kind, *clear.source(a, b)) for kind, a, b in found}
    # Beside a plain span only a longer one says more: the plain pattern then saw just a part.
    return plain, sorted(s for s in added if all(b <= s[1] or s[2] <= a or s[1] <= a and b <= s[2] and b - a < s[2] - s[1] for _, a, b in plain))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, plain, disguised`` for every row: arrays of ``start, end, kind``.

    Places count characters of the source text, end exclusive. Kinds are
    ``email``, ``ip``, ``card`` and ``phone``; spans come by kind in this
    order, then by place. A disguised span may hold a plain one that is part of it.
    """
    def rows(spans):
        return [{"start": a, "end": b, "kind": k} for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))]

    def make():
        def work(texts):
            both = [personal_data(t) for t in texts]
            return [[rows(p) for p, _ in both], [rows(d) for _, d in both]]
        return work

    span = "array<struct<start:long,end:long,kind:string>>"
    return map_texts(docs, make, f"plain {span}, disguised {span}", key, text)
