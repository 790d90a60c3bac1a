"""Replaces personal data by made-up data of the same kind and form.

A keyed permutation maps every value to another of the same form, so one person
or number has the same surrogate wherever it occurs, and two never share one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from heapq import heappop, heappush
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import slices
from .tables import sql_type, table

_ROUNDS = 6


#: Characters that may stand for one another.
ALPHABETS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789"]


@lru_cache(maxsize=4096)
def _alphabet(c: str) -> str:
    """The characters that may replace one: those of its alphabet, or for other scripts its neighbours of the same case."""
    for letters in ALPHABETS:
        if c in letters:
            return letters
    near = map(chr, range(ord(c) & ~31, (ord(c) & ~31) + 32))
    return "".join(x for x in near if x.isalpha() and x.isupper() == c.isupper()) if c.isalpha() else ""


#: Given names by gender; a surrogate comes from the same list.
GIVEN_NAMES = {
    "female": "Agnieszka Aisha Alice Amina Ananya Andrea Angela Anita Anna Anne Annika Astrid Ayşe Barbara Beatriz Birgit Camille Carmen Carolina Caroline Catherine Charlotte Chiara Chloé Christina Christine Claire Claudia Deborah Deepika Diana Dorothy Ekaterina Elena Elizabeth Emily Emma Esther Eva Fatima Fatma Fiona Francesca Gabriela Giulia Greta Hanna Hannah Helen Helena Ingrid Irina Isabel Isabella Jane Jennifer Jessica Joanna Johanna Julia Karen Katarzyna Katharina Kathleen Kavita Khadija Kimberly Larisa Laura Leila Linda Lisa Lucia Magdalena Margaret Maria María Mariam Marie Marta Martina Mary Mei Melissa Michelle Monika Nadia Natalia Natasha Neha Nicole Nora Olga Olivia Pamela Patricia Petra Pooja Priya Rachel Rebecca Sabine Samantha Sandra Sara Sarah Shreya Sofia Sophia Sophie Stephanie Susan Svetlana Tatiana Teresa Ursula Valentina Vanessa Wanjiru Yasmin Yuki Zainab Zeynep".split(),
    "male": "Abdul Abdullah Adam Ahmed Alejandro Alessandro Alexander Ali Amit Anders Andreas Andrew Andrzej Anthony Antonio Arjun Arthur Benjamin Brian Carlos Charles Chinedu Christian Christopher Daniel David Diego Dmitri Dominik Donald Edward Emmanuel Enrique Erik Fabian Felix Fernando Florian François Francisco Frederik George Giovanni Giuseppe Gregory Hans Hassan Henrik Henry Hiroshi Hussein Ibrahim Igor Ivan Jacob Jakub James Jan Javier Jean Jeffrey Jens Johannes John Jonathan Jorge José Joseph Joshua Juan Jürgen Karim Karl Kenji Kenneth Kevin Klaus Krzysztof Kwame Lars Laurent Leonardo Louis Lukas Luis Mahmoud Marco Martin Matthew Michael Miguel Mikhail Mohamed Mohammed Muhammad Mustafa Nicholas Nicolas Nikolai Oleg Oliver Omar Oscar Pablo Patrick Paul Pedro Peter Philippe Pierre Piotr Rafael Rahul Raj Rajesh Ravi Ricardo Richard Robert Ronald Samuel Sanjay Sebastian Sergei Stefan Stephen Steven Sven Takashi Thomas Timothy Tomasz Vijay Vikram Vladimir Walter Wei William Wolfgang Yusuf".split(),
}
#: Forms of address, by which an unlisted name's gender is told.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()

#: Country calling codes of one and two digits; all others have three.
SHORT_CALLING_CODES = "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()

_LISTED = {*TITLES, *sum(GIVEN_NAMES.values(), [])}

#: Words that often follow a name with a capital letter, as the next sentence does, and are no part of it.
_NO_NAMES = set(
    "A About After All Also Although An And Are As At Because Before But By Can Did Do Does During For From Had Has Have He Her His How However I If In Is It Its "
    "May Meanwhile My No Not Now Of On Or Our She Since So Some Than That The Their Then There These They This Those Through To Today Under Until Was We Were What "
    "When Where Which While Who Why Will With Would You Your "
    "Aber Als Am Auch Auf Das Der Die Dies Ein Eine Er Es Für Ich Ihr Im Ist Mit Nach Sie Und Von Wenn Wir Zu "
    "Au Ce Dans Des Du Elle En Est Et Il Je La Le Les Nous Pour Un Une Vous Con De El Ella Ellos Las Lo Los Para Pero Por Que Se Su Una Y".split()
)
_NAME = r"[^\W\d_a-z][^\W\d_]{1,39}"
_GROUP = "[0-9A-Fa-f]{1,4}"
_LOCAL_PHONE = r"(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4})"
#: Another number behind spaces, where a phone number of free form ends.
_NEXT_NUMBER = rf" +(?:\d{{4}}(?:(?: \d{{4}}){{3}}|(?:-\d{{4}}){{3}}|\d{{12}})|\d{{3}}-\d{{2}}-\d{{4}}|(?:\d{{1,3}}\.){{3}}\d{{1,3}}|{_LOCAL_PHONE})(?!\w)"
PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w+-][\w.+-]{0,63}@[\w-]{1,63}(?:\.[\w-]{1,63})*\.[^\W\d_]{2,24}(?![\w-])"),
    "ip": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)"),
    "card": re.compile(r"(?<!\w)(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d{13})(?!\w)"),
    "id_number": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    "phone": re.compile(rf"(?<![\w+])(?:\+\d{{1,3}}[ .-]?{_LOCAL_PHONE}|\+\d(?:(?!{_NEXT_NUMBER})[\d ().-]){{6,18}}\d|{_LOCAL_PHONE})(?!\w)"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    # Public and private networks in use; other texts with colons, such as A::B in program code, are no addresses.
    "ipv6": re.compile(rf"(?<![\w:.])(?=[23][0-9A-Fa-f]{{3}}:|[Ff][CDEcde][0-9A-Fa-f]{{2}}:){_GROUP}(?:(?::{_GROUP}){{7}}|(?::{_GROUP}){{0,5}}::{_GROUP}(?::{_GROUP}){{0,5}})(?![\w:])"),
    "name": re.compile(rf"(?<!\w)(?=[^\W\d_a-z])(?:(?:{'|'.join(TITLES)})\.? {_NAME}(?: {_NAME}){{0,2}}|(?:{'|'.join(sum(GIVEN_NAMES.values(), []))})(?: {_NAME}){{1,2}})(?!\w)"),
}
#: Every number that could be personal lies in such a run, which is found much faster than its kind.
_DIGITS = re.compile(r"[+(]?\d[\d ().+-]{6,}")
_ORDER = list(PATTERNS)
_CAPITAL_WORD = re.compile(rf"(?<!\w){_NAME}(?!\w)")


class Surrogates:
    """Keyed one-to-one replacement of values, each within its own kind and form."""

    def __init__(self, key: bytes) -> None:
        self.key = blake2b(key).digest()

    def _permuted(self, value: int, size: int, kind: str, back: bool = False) -> int:
        """A permutation of range(size), by a Feistel network that is repeated until the value lies in the range."""
        half = (max(size - 1, 1).bit_length() + 1) // 2
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for k in reversed(range(_ROUNDS)) if back else range(_ROUNDS):
                if back:
                    left, right = right ^ self._noise(left, k, size, kind) & mask, left
                else:
                    left, right = right, left ^ self._noise(right, k, size, kind) & mask
            value = left << half | right
            if value < size:
                return value

    def _noise(self, value: int, step: int, size: int, kind: str) -> int:
        return int.from_bytes(blake2b(f"{kind}:{size}:{step}:{value}".encode(), key=self.key).digest())

    def number(self, value: int, size: int, kind: str) -> int:
        """Another number of range(size): the next one on a single cycle through all, so that none stays as it is."""
        return self._permuted((self._permuted(value, size, kind) + 1) % size, size, kind, back=True)

    def text(self, value: str, kind: str) -> str:
        """Another text with a letter of the same alphabet wherever there is a letter, and all other characters as they are."""
        alphabets = [_alphabet(c) for c in value]
        number, size = 0, 1
        for c, a in zip(value, alphabets, strict=True):
            if a:
                number, size = number * len(a) + a.index(c), size * len(a)
        if size == 1:
            return value
        form = kind + "".join(a[0] for a in alphabets if a)
        number, found = self.number(number, size, form), []
        for c, a in zip(reversed(value), reversed(alphabets), strict=True):
            if a:
                number, place = divmod(number, len(a))
                c = a[place]
            found.append(c)
        return "".join(reversed(found))

    def digits(self, value: str, kind: str, keep: int = 0) -> str:
        """The value with other digits after the first ``keep``; equal digits have equal surrogates however they are set."""
        own = re.sub(r"\D", "", value)
        new = iter(own[:keep] + self.text(own[keep:], kind))
        return re.sub(r"\d", lambda _: next(new), value)


def _card(made: Surrogates, value: str) -> str:
    """A card number whose check digit is as right or wrong as before."""
    old = re.sub(r"\D", "", value)
    new = made.text(old[:-1], "card")
    new += str((int(old[-1]) - _check_digit(old[:-1]) + _check_digit(new)) % 10)
    digits = iter(new)
    return re.sub(r"\d", lambda _: next(digits), value)


def _check_digit(digits: str) -> int:
    """The last digit that makes a card number valid."""
    doubled = [int(c) * (2 - k % 2) for k, c in enumerate(reversed(digits))]
    return -sum(x // 10 + x % 10 for x in doubled) % 10


def _ip(made: Surrogates, value: str) -> str:
    """An address of the same sort: private ones stay in their network, public ones public."""
    old = int.from_bytes(bytes(map(int, value.split("."))))
    for network, bits in ((0x0A000000, 24), (0x7F000000, 24), (0xAC100000, 20), (0xC0A80000, 16), (0, 24), (0xE0000000, 29)):
        if old >> bits == network >> bits:
            return ".".join(map(str, (network | made.number(old - network, 1 << bits, "ip")).to_bytes(4)))
    new = made.number(old, 1 << 32, "ip")
    while new >> 24 in (0, 10, 127) or new >> 20 == 0xAC1 or new >> 16 == 0xC0A8 or new >> 29 == 7:
        new = made.number(new, 1 << 32, "ip")
    return ".".join(map(str, new.to_bytes(4)))


def _ipv6(made: Surrogates, value: str) -> str:
    """An address in the same sort of network, told by the first group. Groups that are zero stay so, which keeps its short form."""
    try:
        old = IPv6Address(value)
    except ValueError:  # too many groups
        return value
    first, *groups = (int(x, 16) for x in old.exploded.split(":"))
    number, size = 0, 1
    for x in filter(None, groups):
        number, size = number * 0xFFFF + x - 1, size * 0xFFFF
    number, new = made.number(number, size, "ipv6" + "".join("01"[x > 0] for x in groups)), []
    for x in reversed(groups):
        if x:
            number, x = divmod(number, 0xFFFF)
            x += 1
        new.append(x)
    address = IPv6Address(b"".join(x.to_bytes(2) for x in [first, *reversed(new)]))
    text = address.exploded if len(value) == len(old.exploded) else str(address)
    return text.upper() if value == value.upper() else text


def _any_case(made: Surrogates, value: str, kind: str) -> str:
    """Another text in the same letter case, and the same one for every letter case of the value."""
    small = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)
    new = made.text(small, kind)
    return "".join(x.upper() if c != s and x.upper().lower() == x else x for c, s, x in zip(value, small, new, strict=True))


def _email(made: Surrogates, value: str) -> str:
    """Another name at another domain; people who share a domain still do, and its last part stays."""
    name, _, domain = value.partition("@")
    *own, last = domain.split(".")
    return f"{_any_case(made, name, 'mailbox')}@{'.'.join(_any_case(made, x, 'domain') for x in own)}.{last}"


def _name(made: Surrogates, value: str) -> str:
    """A given name of the same gender, and another surname of the same script; titles stay."""
    found = []
    for word in value.split(" "):
        listed = next(((k, v) for k, v in GIVEN_NAMES.items() if word in v), None)
        if word.rstrip(".") in TITLES:
            found.append(word)
        elif listed:
            found.append(listed[1][made.number(listed[1].index(word), len(listed[1]), listed[0])])
        else:
            new = made.text(word, "surname")
            while new in _LISTED and new != word:  # else it could also be the surrogate of a listed name
                new = made.text(new, "surname")
            found.append(new)
    return " ".join(found)


def _phone(made: Surrogates, value: str) -> str:
    """Another number in the same country. A 0 in brackets, which is dialled only at home, is not part of it."""
    if value[0] != "+":
        return made.digits(value, "phone")
    before, home, after = value.partition("(0)")
    own = re.sub(r"\D", "", before + after)
    code = next((n for n in (1, 2) if own[:n] in SHORT_CALLING_CODES), 3)
    new = made.digits(before + after, "phone", keep=code)
    return new[: len(before)] + home + new[len(before) :]


def _account_check(country: str, account: str) -> int:
    """The two check digits that make an international account number valid."""
    return 98 - int("".join(str(int(c, 36)) for c in account + country) + "00") % 97


def _account(made: Surrogates, value: str) -> str:
    """Another account in the same country, whose check digits are as right or wrong as before."""
    country, check, old = value[:2], int(value[2:4]), value[4:]
    new = made.text(old, "account")
    right, now = (_account_check(country, x.replace(" ", "")) for x in (old, new))
    return f"{country}{(check - right + now) % 100:02}{new}"


_MAKERS = {
    "email": _email,
    "ip": _ip,
    "card": _card,
    "id_number": lambda made, value: made.digits(value, "id_number"),
    "phone": _phone,
    "account": _account,
    "ipv6": _ipv6,
    "name": _name,
}


def entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in a text, in order and without overlaps.

    Once a person is named in full or with a title, each part of the name counts wherever the text holds it.
    """
    ahead: list[tuple[int, int, int, int]] = []

    def look(kind: str, start: int, limit: int) -> None:
        if m := PATTERNS[kind].search(text, start, limit):
            heappush(ahead, (m.start(), _ORDER.index(kind), m.end(), limit))

    for kind, sign in (("email", "@"), ("account", ""), ("ipv6", ":"), ("name", "")):
        if sign in text:
            look(kind, 0, len(text))
    for run in _DIGITS.finditer(text):
        for kind in ("ip", "card", "id_number", "phone"):
            look(kind, run.start(), min(len(text), run.end() + 2))
    end, kept = 0, []
    while ahead:
        start, k, stop, limit = heappop(ahead)
        if start >= end:
            kept.append((_ORDER[k], start, stop))
            end = stop
        look(_ORDER[k], end, limit)  # what overlaps the last one may hide another behind it
    return _with_mentions(text, kept)


def _with_mentions(text: str, found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """``found`` and, between its spans, the single words that are part of a name among them."""
    parts = {word for kind, start, stop in found if kind == "name" for word in text[start:stop].split(" ")}
    parts -= {word for word in parts if word.rstrip(".") in TITLES or word in _NO_NAMES}
    if not parts:
        return found
    kept, end = [], 0
    for span in [*found, ("", len(text), len(text))]:
        kept += [("name", *m.span()) for m in _CAPITAL_WORD.finditer(text, end, span[1]) if m[0] in parts]
        kept.append(span)
        end = span[2]
    return kept[:-1]


def replaced(made: Surrogates, text: str) -> tuple[str, list[dict[str, object]]]:
    """The text with surrogates, and the kind and place of each in characters, end exclusive."""
    parts, spans, end, size = [], [], 0, 0
    for kind, start, stop in entities(text):
        new = _MAKERS[kind](made, text[start:stop])
        parts += [text[end:start], new]
        size += start - end
        spans.append({"kind": kind, "start": size, "end": size + len(new)})
        size, end = size + len(new), stop
    return "".join([*parts, text[end:]]), spans


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """(doc_id, text, surrogates) of each row: the text with made-up personal data, and where it stands.

    The same ``key`` gives the same surrogates in every run. A null text stays
    null, and a text without personal data stays as it is. Repeated rows are
    replaced alike; other columns are ignored.
    """
    schema = f"doc_id {sql_type(docs, 'doc_id')}, text string, surrogates array<struct<kind:string,start:int,end:int>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = Surrogates(key)
        for batch in batches:
            for part in slices(batch, 1):
                found = [(None, []) if x is None else replaced(made, x) for x in part.column(1).to_pylist()]
                texts, spans = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string()), pa.array(spans, kind)], ["doc_id", "text", "surrogates"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def document_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for its personal data, by the key in spark.ccrlens.surrogateSecret or a new one.

    Spark hides settings with "secret" in their name from its logs.
    """
    key = spark.conf.get("spark.ccrlens.surrogateSecret", None)
    return replace_personal_data(table(spark, folder, "documents"), key.encode() if key else os.urandom(32))
