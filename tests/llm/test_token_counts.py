"""Token counts equal those of the tokenizer library over whole texts."""

import os

import pyarrow as pa
import pytest

from ccrlens.llm.arrow_text import pieces, flat
from ccrlens.llm.encoder import PieceEncoder
from ccrlens.llm.token_counts import count_tokens

TEXTS = [
    "",
    None,
    "Plain words, and more.",
    "a  b   c \n\n d\t e ",
    "<|endoftext|> twice<|endoftext|>  x <|startoftext|>",
    "it's we're 9's !'s \"quoted\" don't",
    "日本 語　の x  y   z é́ ́a",
    "x" * 9000,
    " " * 3000 + "end",
    "Long text, with words; " * 20_000,
    "Plain words, and more.",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    from tokenizers import Tokenizer

    whole = [Tokenizer.from_file(path(name)).encode(x or "", add_special_tokens=False).ids for x in TEXTS]
    ids, counts = PieceEncoder(path(name), keep_ids=True).encode(pa.array(TEXTS))
    assert counts.tolist() == [len(x) for x in whole]
    assert ids.tolist() == sum(whole, [])


def test_pieces_join_to_the_texts_whatever_the_block():
    data, offsets = flat(pa.array(TEXTS))
    for block in (7, 1000, 1 << 20):
        rows = [""] * len(TEXTS)
        for found, row in pieces(data, offsets, block):
            for text, k in zip(found.to_pylist(), row, strict=True):
                rows[k] += text
        assert rows == [x or "" for x in TEXTS]


def test_counts_of_odd_rows(spark):
    rows = [(k, x, "clash") for k, x in enumerate(TEXTS)] + [(None, "no id", None), (2, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path("byte_bpe_50k.json"))
    expected = sorted((str(k), len((x or "").encode()), len(whole.encode(x or "").ids)) for k, x, _ in rows)
    found = count_tokens(docs, path("byte_bpe_50k.json")).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == expected
    assert count_tokens(docs.limit(0), path("byte_bpe_50k.json")).count() == 0
