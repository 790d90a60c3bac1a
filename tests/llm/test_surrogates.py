"""Personal data is replaced one to one, in kind and form. All of it is made up for the test."""

import re
from ipaddress import IPv6Address

import pytest

from ccrlens.llm.surrogates import GIVEN_NAMES, PATTERNS, Surrogates, _check_digit, entities, replace_personal_data, replaced

MADE = Surrogates(b"test")
TEXT = (
    "Frau Anna Schmidt (anna.schmidt+x@mail.example.org, +1 (389) 555-5010) met Mr. José Ωμέγα at 233.233.171.252!! "
    "Card 4539578763621486 or 4539 5787 6362 1486, server 192.168.0.7, id 123-45-6789, DE89 3704 0044 0532 0130 00. "
    "Peter Miller wrote to anna.schmidt+x@mail.example.org, then called 389-555-5010."
)
CLEAN = "Anna said on 2021-08-02 at 10:30 that version 1.2.3.4.5 costs 1,234,567.89 or 12 345 678, see page 100-200. a@b"


def test_kinds_found():
    assert [(kind, TEXT[a:b]) for kind, a, b in entities(TEXT)] == [
        ("name", "Frau Anna Schmidt"),
        ("email", "anna.schmidt+x@mail.example.org"),
        ("phone", "+1 (389) 555-5010"),
        ("name", "Mr. José Ωμέγα"),
        ("ip", "233.233.171.252"),
        ("card", "4539578763621486"),
        ("card", "4539 5787 6362 1486"),
        ("ip", "192.168.0.7"),
        ("id_number", "123-45-6789"),
        ("account", "DE89 3704 0044 0532 0130 00"),
        ("name", "Peter Miller"),
        ("email", "anna.schmidt+x@mail.example.org"),
        ("phone", "389-555-5010"),
    ]
    assert replaced(MADE, CLEAN) == (CLEAN, [])


@pytest.mark.parametrize("gap", [" ", " " * 3, " " * 45])
def test_long_lists_and_padded_columns_of_numbers(gap):
    phones = [("phone", f"555-{k}-4567") for k in range(123, 163)]
    cards = [("card", f"4539 5787 6362 {k}") for k in range(1486, 1526)]
    ips = [("ip", f"233.233.171.{k}") for k in range(40)]
    mixed = [("phone", "+49 30 1234567"), *cards[:1], ("phone", "555 123 4567"), *cards[1:2], ("id_number", "123-45-6789"), *ips[:1], ("phone", "+1 555 123 4567"), *phones[:1]]
    for numbers in (phones, cards, ips, mixed * 5):
        text = gap.join(x for _, x in numbers)
        assert [(kind, text[a:b]) for kind, a, b in entities(text)] == numbers


def test_parts_of_a_name_are_replaced_alike_wherever_they_stand():
    text = "Schmidt left. Then Anna Schmidt and Priya Patel met Mr Weber. The end: Anna's car, Patel, WEBER and Weber; Schmidtchen The Annas"
    new, spans = replaced(MADE, text)
    assert [text[a:b] for _, a, b in entities(text)] == ["Schmidt", "Anna Schmidt", "Priya Patel", "Mr Weber", "Anna", "Patel", "Weber"]
    early, anna, priya, weber, *later = [new[x["start"] : x["end"]] for x in spans]
    assert [early, *later] == [anna.split()[1], anna.split()[0], priya.split()[1], weber.split()[1]]
    text = "Mary The cat sat. The cat and Mary left."
    assert [text[a:b] for _, a, b in entities(text)] == ["Mary The", "Mary"]


def test_surrogates_keep_form_gender_and_identity():
    text, spans = replaced(MADE, TEXT)
    new = [text[x["start"] : x["end"]] for x in spans]
    old = [TEXT[a:b] for _, a, b in entities(TEXT)]
    assert [x["kind"] for x in spans] == [kind for kind, *_ in entities(TEXT)] == [kind for kind, *_ in entities(text)]
    assert not set(old) & set(new)
    assert re.match(r"Frau (\w+) [A-Z][a-z]{6}$", new[0])[1] in GIVEN_NAMES["female"]
    assert new[10].split()[0] in GIVEN_NAMES["male"]
    assert new[1] == new[11] and re.fullmatch(r"[a-z]{4}\.[a-z]{7}\+[a-z]@[a-z]{4}\.[a-z]{7}\.org", new[1])
    assert new[2].startswith("+1 (") and new[7].startswith("192.168.")
    assert new[5] == new[6].replace(" ", "") and _check_digit(new[5][:-1]) == int(new[5][-1])
    assert replaced(Surrogates(b"other"), TEXT)[0] != text


def test_every_way_to_write_a_value_has_one_surrogate():
    def plain(text):
        return re.sub(r"[^\w@+]", "", replaced(MADE, text)[0].replace("(0)", "")).lower()

    for ways in (
        ["+13895555010", "+1 389 555 5010", "+1 (389) 555-5010", "+1.389.555.5010"],
        ["+442079460958", "+44 20 7946 0958", "+44 (0)20 7946 0958"],
        ["+35312345678", "+353 1 234 5678"],
        ["Anna.Schmidt@Mail.org", "anna.schmidt@mail.org", "ANNA.SCHMIDT@MAIL.ORG"],
        ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"],
    ):
        assert len({plain(x) for x in ways}) == 1
        assert plain(ways[0]) not in {re.sub(r"[^\w@+]", "", x).lower() for x in ways}
    assert replaced(MADE, "+1 389 555 5010")[0].startswith("+1 ")
    assert replaced(MADE, "Anna.Schmidt@Mail.org")[0][0].isupper()


def test_no_two_phone_numbers_share_a_surrogate():
    numbers = [f"+{code}{rest}" for code in ("1", "7", "20", "44", "353", "999") for rest in range(2_000_000, 2_000_400)]
    assert len({replaced(MADE, x)[0] for x in numbers}) == len(numbers)


def test_valid_accounts_stay_valid_and_others_invalid():
    def valid(text):
        return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1

    for account in ("DE89370400440532013000", "GB82WEST12345698765432", "FR1420041010050500013M02606"):
        new = replaced(MADE, account)[0]
        assert valid(account) and valid(new) and new != account and new[:2] == account[:2]
    assert not valid(replaced(MADE, "DE88370400440532013000")[0])


def test_long_addresses():
    text = "From 2001:db8::8a2e:370:7334, 2001:0db8:0000:0000:0000:8a2e:0370:7334 or FE80::1; at 10:30:15, a::b, 2021:08:02, ABC::DEF and 2001:1:2:3:4::5:6:7:8."
    found = [text[a:b] for kind, a, b in entities(text) if kind == "ipv6"]
    assert found[:3] == ["2001:db8::8a2e:370:7334", "2001:0db8:0000:0000:0000:8a2e:0370:7334", "FE80::1"]
    short, full, local = (replaced(MADE, x)[0] for x in found[:3])
    assert IPv6Address(short) == IPv6Address(full) != IPv6Address(found[0])
    assert len(full) == 39 and "::" in short and local.startswith("FE80::") and local != "FE80::1"
    assert replaced(MADE, text)[0].endswith("; at 10:30:15, a::b, 2021:08:02, ABC::DEF and 2001:1:2:3:4::5:6:7:8.")


@pytest.mark.parametrize("size", [2, 3, 25, 1000])
def test_permutations_are_one_to_one_without_fixed_points(size):
    found = [MADE.number(k, size, "x") for k in range(size)]
    assert sorted(found) == list(range(size))
    assert all(k != x for k, x in enumerate(found))


def test_no_two_names_share_a_surrogate():
    names = ["Anna Bo", "Emma Bo", *(f"Mr {a}{b}{c}{d} Bo" for a in "AEO" for b in "bnmt" for c in "nmst" for d in "aei")]
    assert len({replaced(MADE, x)[0].removeprefix("Mr ") for x in names}) == len({x.removeprefix("Mr ") for x in names})


def test_rows(spark):
    rows = [(1, TEXT, "x"), (1, TEXT, "x"), (None, CLEAN, "x"), (2, None, "x"), (3, "", None)]
    rows += [(4, "word " * 100_000 + TEXT, "x"), (5, "9" * 100_000 + "@", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, surrogates string")
    found = replace_personal_data(docs, b"test").collect()
    assert [(r.doc_id, r.text) for r in found] == [(k, x if x is None else replaced(MADE, x)[0]) for k, x, _ in rows]
    assert not any(PATTERNS["email"].search(r.text or "") and "schmidt" in r.text for r in found)
    assert replace_personal_data(docs.limit(0), b"test").count() == 0
