"""Aligned tokens equal a plain comparison of every pair of tokens."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from ccrlens.llm import token_alignment
from ccrlens.llm.token_alignment import align_tokens, inner_tokens


def test_jumps_find_the_same_tokens_as_a_set_comparison():
    pick = np.random.default_rng(3)
    for share in (0.02, 0.3, 0.9):
        for size in (1, 2, 7, 500):
            a, b = (np.append(np.flatnonzero(pick.random(size) > share * pick.random()), size) for _ in range(2))
            expected = [np.flatnonzero(~np.isin(x, y)).tolist() for x, y in ((a, b), (b, a))]
            assert list(inner_tokens(a, b)) == expected
            assert inner_tokens(a, a) == ([], [])


def plain_alignment(texts):
    """Per text: (n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256), from all pairs of tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    assert ByteLevel().decode(["Ġa"]) == " a"
    bytes_of = {c: k for k, c in enumerate(byte_letters())}
    found = []
    for text in texts:
        tokens_a, tokens_b = [], []
        if text:
            encoded = a.encode(" " + text, add_special_tokens=False)
            tokens_a = [(k, bytes(bytes_of[c] for c in token)) for k, token in zip(encoded.ids, encoded.tokens)]
            for k in b.encode(text):
                piece = b.id_to_piece(k)
                tokens_b.append((k, bytes([int(piece[3:5], 16)]) if b.is_byte(k) else piece.replace("▁", " ").encode()))
            if any(b"".join(x for _, x in own) != (" " + text).encode() for own in (tokens_a, tokens_b)):
                tokens_a, tokens_b = [], []
        spans = []
        for own in (tokens_a, tokens_b):
            ends = np.cumsum([0] + [len(x) for _, x in own]).tolist()
            spans.append([(start, end, k) for start, end, (k, _) in zip(ends, ends[1:], own)])
        links = [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if s < f and t < e]
        cuts = [0, *sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})]
        groups = ["|".join(",".join(str(k) for s, _, k in own if low <= s < high) for own in spans) for low, high in zip(cuts, cuts[1:])]
        found.append((len(tokens_a), len(tokens_b), len(groups), links, ";".join(groups)))
    counts = Counter(link for x in found for link in x[3])
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return [
        (*x[:3], len(x[3]), sum(counts[i] == best[i[1]] for i in x[3]), sum(counts[i] for i in x[3]), sha256(x[4].encode()).hexdigest() if x[0] else "")
        for x in found
    ]


def byte_letters():
    visible = [k for k in range(256) if 33 <= k <= 126 or 161 <= k <= 172 or k >= 174]
    letters, other = {k: chr(k) for k in visible}, 256
    for k in range(256):
        if k not in letters:
            letters[k], other = chr(other), other + 1
    return [letters[k] for k in range(256)]


@pytest.mark.parametrize("common", [1_000_000, 40, 0])
def test_alignment_equals_all_pairs_of_tokens(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)  # so that rare pairs are joined as in a large table
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeñßé", k=pick.randint(1, 9))) for _ in range(60)] + ["ﬁ", "日本語", "🙂", "don't", "2024", "é"]
    texts = ["".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\n", ", ", "\t"]) for _ in range(pick.choice([1, 5, 60]))) for _ in range(40)]
    texts += [None, "", " ", "\n\n", "a▁b", "<|endoftext|> and <s> </s> <unk> <0x41>", texts[0], "nul\x00byte", " leading"]
    rows = [(k, text, 0) for k, text in enumerate(texts)]
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int")
    found = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    assert [tuple(r)[1:] for r in found.orderBy("doc_id").collect()] == plain_alignment(texts)
    if not common:
        nothing = align_tokens(docs.limit(0), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
        assert nothing.count() == 0


def test_workers_keep_a_bounded_number_of_pieces():
    """Texts of ever new words, more than an encoder may keep; the first text is encoded alike at the end."""
    folder = os.environ["TOKENIZER_DIR"]
    encoders = token_alignment.byte_encoder(os.path.join(folder, "byte_bpe_50k.json")), token_alignment.word_encoder(os.path.join(folder, "piece_bpe_32k.model"))
    for encoder in encoders:
        texts = [pa.array(["".join(f" {k:x}" for k in range(start, start + 50_000))]) for start in range(0, 350_000, 50_000)]
        first = encoder.encode(texts[0])[0]
        most = max(len(encoder.known) for text in texts if encoder.encode(text))
        assert most <= 300_000
        assert np.array_equal(encoder.encode(texts[0])[0], first)
