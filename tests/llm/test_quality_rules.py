"""Base counts equal a plain count of each text; prose is kept and junk is not."""

import math
import random
import re
from collections import Counter

import numpy as np

from ccrlens.llm.quality_rules import COMMON_WORDS, divergence, drop_low_quality, judge_quality, references

SPACE = "\x20\x09-\x0d"


def prose(language, size, seed):
    """Invented prose: common words of the language between made-up ones."""
    pick = random.Random(seed)
    common = COMMON_WORDS[language].split()
    made = ["".join(pick.choices("aeioulnrst", k=pick.randint(3, 9))) for _ in range(400)]
    words = [pick.choice(common if pick.random() < 0.45 else made) for _ in range(size)]
    return " ".join(w.capitalize() if k % 11 == 0 else w + "." * (k % 11 == 10) for k, w in enumerate(words))


def plain_counts(text):
    words = re.findall(f"[^{SPACE}]+", text)
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(f"[^{SPACE}]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_counts_and_verdicts(spark):
    clean = {k: (prose(lang, 300, k), lang) for k, lang in enumerate(list(COMMON_WORDS) * 6)}
    shouted = {100: (prose("en", 300, 1).upper().replace(" ", "!! "), "en"), 101: (prose("fr", 300, 2).replace(" ", "$$$ "), "fr")}
    menu = {102: (" | ".join(prose("en", 900, 3).translate({ord(x): None for x in "."}).split()[::3][:5] * 40), "en")}
    odd = {
        200: (None, None),
        201: ("", "en"),
        202: (" \n\t\n ", "de"),
        203: ("one line\none line\n\none line\n  \n  ", "xx"),
        204: (prose("es", 120_000, 4), "es"),
        205: (prose("en", 300, 0), None),
        206: ("déjà \x0b vu \x1c " * 40, "fr"),
        207: ("日本語 の 文章 " * 30, "ja"),
    }
    texts = clean | shouted | menu | odd
    rows = [(k, text, lang, "clash") for k, (text, lang) in texts.items()] + [(None, "no id", None, None), (0, *clean[0], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    found = judge_quality(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for k, (text, _) in texts.items():
        r = by_id[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text or ""), k
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert all(by_id[k].kept for k in [*clean, 204, 205])
    assert not any(by_id[k].kept for k in [*shouted, *menu, 200, 201, 202, 203])
    assert judge_quality(docs.limit(0)).count() == 0
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r.doc_id) for r in found if r.kept)
    assert drop_low_quality(docs.limit(0)).count() == 0
    alone = judge_quality(docs.where("doc_id < 100 OR doc_id >= 200")).collect()
    assert all(r == by_id[r.doc_id] for r in alone if r.doc_id), "junk elsewhere changes no verdict"


def test_divergence_equals_its_definition():
    """The mean information, in bits, by which each side differs from the mixture of both."""
    pick = np.random.default_rng(3)
    for shares in (x for both in references().values() for x in both):
        assert math.isclose(shares.sum(), 1) and (shares >= 0).all()
        counts = pick.integers(0, 9, (5, len(shares)))
        for row, found in zip(counts, divergence(counts, shares), strict=True):
            own = [float(x) / sum(row) for x in row]
            terms = [x * math.log2(2 * x / (p + q)) for p, q in zip(own, shares, strict=True) for x in (p, q) if x]
            assert math.isclose(found, sum(terms) / 2, abs_tol=1e-12)
