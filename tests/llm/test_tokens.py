"""Token counts, SentencePiece ids and packed sequences against the libraries' own results."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortwise.llm.cutting_stock import WordTokens, cutting_plan, pack
from cohortwise.llm.piece_agenda import encode_and_decode
from cohortwise.llm.ranked_merges import token_counts


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def texts_of(df):
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


def test_token_counts_equal_the_library(odd_documents, tokenizers_dir):
    content = (tokenizers_dir / "byte_bpe_50k.json").read_text()
    library = Tokenizer.from_str(content)
    want = Counter((i, len(t.encode()), n := len(library.encode(t, add_special_tokens=False).ids), n > 20) for i, t in texts_of(odd_documents))
    assert Counter(map(tuple, token_counts(odd_documents, content, limit=20).collect())) == want


def test_piece_ids_and_texts_equal_the_library(odd_documents, tokenizers_dir):
    content = (tokenizers_dir / "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=content)
    want = Counter()
    for i, t in texts_of(odd_documents):
        ids = library.encode(t)
        want[i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))] += 1
    assert Counter(map(tuple, encode_and_decode(odd_documents, content).collect())) == want


def test_packed_pieces_hold_every_id_once(odd_documents, tokenizers_dir):
    content = (tokenizers_dir / "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(content)
    rows = pack(odd_documents, content, width=64).collect()
    of = defaultdict(list)
    for i, t in texts_of(odd_documents):
        of[i].append(np.array(library.encode(t, add_special_tokens=False).ids + [1], "<u4"))
    held = defaultdict(list)
    for r in rows:
        ids = of[r.doc_id][0]  # rows that share an id share their text here
        assert r.doc_tokens == len(ids) and r.length > 0
        assert r.ids_crc32 == zlib.crc32(ids[r.start: r.start + r.length].tobytes())
        held[r.doc_id].append((r.start, r.length))
    for i, same in of.items():
        covered = Counter(p for s, n in held[i] for p in range(s, s + n))
        assert covered == Counter({p: len(same) for p in range(len(same[0]))})
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64


def test_words_share_what_is_known_of_their_parts(tokenizers_dir):
    """Words made up for the test, some of letters that libraries may classify or lower-case in their own ways."""
    content = (tokenizers_dir / "word_bpe_49k.json").read_text()
    tokens, library = WordTokens(content, "<|startoftext|>"), Tokenizer.from_str(content)
    texts = ["Zorkelbran, (ZORKELBRAN)! zorkelbran's", "don't 'tis ''s x'll42nd a<b <|endoftext|>a ÀÉ×ß÷ÿ", "İΣΑΣ été a b a\x1cb 1½² ªº ~!@#$", "", " \n\t"]
    assert tokens.encode(texts) == [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert b"zorkelbran" in tokens.cache  # which stands in the texts only with signs around it


@pytest.mark.parametrize("text, tokens", [("", 1), ("the cat sat on the mat", 7)])
def test_short_texts_need_few_sequences(spark, tokenizers_dir, text, tokens):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text")).coalesce(2)
    rows = pack(docs, (tokenizers_dir / "word_bpe_49k.json").read_text()).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert sum(r.n for r in rows) == 20_000 * tokens and all(r.n == r.end <= 2048 for r in rows)
    assert len(rows) <= 1.04 * 20_000 * tokens / 2048 + 2


def test_plan_uses_up_the_histogram_with_little_waste():
    rng = np.random.default_rng(3)
    histogram = Counter(np.minimum(rng.lognormal(3, 1, 20_000).astype(int) + 1, 128).tolist())
    plan = cutting_plan(histogram)
    used = Counter()
    for pattern, times in plan:
        assert sum(s * n for s, n in pattern.items()) <= 128
        used.update({s: n * times for s, n in pattern.items()})
    assert used == histogram
    assert sum(t for _, t in plan) <= 1.01 * sum(s * n for s, n in histogram.items()) / 128 + 1


def test_no_documents(no_documents, tokenizers_dir):
    assert not token_counts(no_documents, (tokenizers_dir / "byte_bpe_50k.json").read_text()).collect()
    assert not encode_and_decode(no_documents, (tokenizers_dir / "piece_bpe_32k.model").read_bytes()).collect()
    assert not pack(no_documents, (tokenizers_dir / "word_bpe_49k.json").read_text()).collect()
