import base64
import os
from pathlib import Path

import pytest
import tiktoken

from backboard.llm.queries import RANK_FILE, TOKENIZER_FILE
from backboard.llm.vocabulary import Vocabulary
from tests.helpers import settings
from tests.llm.corpus import make_edge_case_tables, write_tables

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd-corpus"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the realistic sample, edge-case and empty corpus directories."""
    if request.param == "odd_corpus":
        request.getfixturevalue("without_broadcasts")
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Force shuffle joins and multiple Arrow batches so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr("backboard.llm.frames.MAX_BROADCAST_BYTES", -1)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def encode():
    """Return a tiktoken reference encoder for the same vocabulary."""
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
