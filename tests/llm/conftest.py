import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

#: Made-up texts that are awkward to handle: empty, blank, accents, emoji, long words, special strings, controls.
ODD_TEXTS = [
    None, "", " ", "  \n ", "a", "the cat sat on the mat", "The Cat\tsat\r\non the mat", "été déjà vu, cœur ﬁn",
    "x" * 5000, "aaa aaaa aaaaa ab" * 50, "😀 family 👨‍👩‍👧 é ‍", "<|endoftext|> and <s> </s> <unk><|endoftext|>x",
    "one\x00two\x1fthree\x85four　five", "don't WE'LL 12345 $$$ !?…", "▁under▁score ▁", "日本語のテキスト と 中文",
    "same words again\n" * 40, "the cat sat on the mat",
]


@pytest.fixture(scope="session")
def tokenizers_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: odd texts, a null id, a repeated row, and columns whose names operators use themselves."""
    rows = [(k, t, "x", k) for k, t in enumerate(ODD_TEXTS)] + [(None, "no id here", "y", 1), (5, ODD_TEXTS[5], "x", 5)]
    return (spark.createDataFrame(rows, "doc_id long, text string, id string, size long")
            .withColumn("n_tokens", F.lit("clash")).repartition(3))


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
