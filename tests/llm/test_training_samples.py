"""Source audits, token files and draws towards a target, on small tables made up for these tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlelake.llm import divergence, resampling, token_files
from candlelake.workspace import fresh_dir
from conftest import duck_over

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = "The market's Übung opened higher, 7 of 12 shares rose; prices café fell later".split()
ROWS = [
    *[(i, " ".join(WORDS[i % 5 :] * (i % 4 + 1)), "en" if i % 3 else "de", f"s{i % 4}") for i in range(60)],
    (60, None, "en", None),
    (61, "", None, ""),
    (62, " \n ... ", None, "s0"),
    (63, "new market " * 5000, "en", "s0"),
    (63, "new market " * 5000, "en", "s0"),
    (64, "einmal", "xx", "s1"),
    (64, "zweimal", "xx", "s2"),
    (None, "prices of shares without an id rose and fell and rose again later on the day as " * 3, "en", "s1"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id bigint, text string, lang string, source string")
    clashing = ["term", "uses", "item", "rank", "place", "row", "order", "number", "part", "score", "start", "size"]
    return rows.withColumns({name: F.lit("x") for name in clashing}).repartition(5).cache()


def test_source_audit_equals_sql(docs):
    con = duck_over("")
    con.register("documents", pa.Table.from_pylist([dict(zip(("doc_id", "text", "lang", "source"), row)) for row in ROWS]))
    query = Path(divergence.__file__).with_name("source_divergence.sql").read_text()
    expected = con.sql(query).df()
    assert set(expected["part"]) == {"pair", "term"} and (expected["value"][expected["lang"] == "xx"] == 0).all()
    assert_same_rows(divergence.audit_sources(docs), expected)


def test_shares_of_huge_counts_are_exact():
    uses, sizes = np.array([0, 12_345_678_901_234, 10**15 - 1]), np.array([10**15, 10**15 + 7, 10**15])
    assert divergence.shares(uses, sizes).tolist() == [1 + 10**9 * (u + 1) // s for u, s in zip(uses.tolist(), sizes.tolist())]


@pytest.mark.parametrize("file_tokens", [100, 1 << 20])
def test_token_files_hold_every_text_in_order(docs, spark, file_tokens):
    folder = fresh_dir(spark, "token-files")
    files = token_files.write_token_files(docs, VOCABULARY, folder, sequence_tokens=64, file_tokens=file_tokens)
    library, expected, start = Tokenizer.from_file(VOCABULARY), [], 0
    for doc_id, text, *_ in sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_documents(files, folder).collect()), key=lambda row: row[1]) == expected
    assert files.agg(F.sum("tokens")).first()[0] == start and (files.count() > 20) == (file_tokens == 100)


def test_byte_tokenizer_equals_the_library():
    tokenizer, library = token_files.ByteTokenizer(Path(VOCABULARY).read_text()), Tokenizer.from_file(VOCABULARY)
    for text in ["", "don't  stop\n\n now\t", "<|endoftext|>x", "Über 12½ \x1c\x85 \u3000日本語 🙂", "ab" * 9000, " " * 1_200_000 + "x"]:
        assert tokenizer.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_sequences_are_views_of_the_mapped_file(tmp_path):
    path, count = str(tmp_path / "tokens.arrow"), token_files.SEQUENCES_PER_BATCH * 2 + 3
    with pa.OSFile(path, "wb") as sink:
        writer = token_files.SequenceWriter(sink, pa.uint16(), 8)
        writer.add(1, np.arange(8 * count - 5))
        writer.close()
    file = token_files.SequenceFile(pa.memory_map(path))
    ids, mask = file[count - 1]
    assert len(file) == count and ids.tolist() == [8 * count - 8, 8 * count - 7, 8 * count - 6, 0, 0, 0, 0, 0]
    assert mask.to_pylist() == [True] * 3 + [False] * 5 and not ids.flags.owndata
    assert file[token_files.SEQUENCES_PER_BATCH][0][0] == 8 * token_files.SEQUENCES_PER_BATCH
    with pytest.raises(IndexError):
        file[count]


def plain_draw(rows, target, percent):
    """The drawn documents by sorting all of them."""

    def features(text):
        folded = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)

    corpus, wanted = sum((features(text)[1] for _, text in rows), Counter()), sum((features(t)[1] for t in target), Counter())
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in corpus}
    found = []
    for doc_id, text in rows:
        words, own = features(text)
        weight = sum(gain[b] * n for b, n in own.items())
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        luck = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found.append((doc_id, own.total(), weight, weight + luck, words))
    long = sorted((r for r in found if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(row): i + 1 for i, row in enumerate(long[: len(long) * percent // 100])}
    return [(*row[:4], ranks.get(id(row))) for row in found]


@pytest.mark.parametrize(("percent", "sorted_at_once"), [(30, 1), (5, 10), (100, 50_000), (1, 50_000)])
def test_draw_equals_a_full_sort(docs, spark, percent, sorted_at_once):
    target = ["Shares rose and prices fell", None, "the café opened later"]
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    drawn = resampling.draw_like_target(docs, texts, percent, sorted_at_once=sorted_at_once).collect()
    none_last = lambda row: [(value is None, value or 0) for value in row]
    assert sorted(map(tuple, drawn), key=none_last) == sorted(plain_draw([r[:2] for r in ROWS], target, percent), key=none_last)


def test_empty_tables(docs, spark):
    none = docs.where("doc_id < 0")
    assert divergence.audit_sources(none).isEmpty() and resampling.draw_like_target(none, none).isEmpty()
    folder = fresh_dir(spark, "token-files")
    assert token_files.read_documents(token_files.write_token_files(none, VOCABULARY, folder), folder).isEmpty()
    assert resampling.draw_like_target(docs, none).count() == len(ROWS)
