"""Tests for helpers that run inside Python workers. No Spark session is required."""

import gc
import weakref

import pytest

from paxdesk.llm.tokens import Vocabulary
from paxdesk.llm.warc import arrow_uri


def test_tokenizer_is_freed_with_its_vocabulary():
    gc.disable()
    try:
        vocabulary = Vocabulary.read()
        vocabulary.tokenizer.encode([b"kalomitu renshavo"])
        tokenizer_ref = weakref.ref(vocabulary.tokenizer)
        del vocabulary
        assert tokenizer_ref() is None
    finally:
        gc.enable()


# The bucket names and hostnames are fictitious.
@pytest.mark.parametrize(
    ("folder", "uri"),
    [
        ("s3a://crawls/s3a:/pages", "s3://crawls/s3a:/pages"),
        ("s3n://crawls/pages", "s3://crawls/pages"),
        ("hdfs://names:8020/pages", "hdfs://names:8020/pages"),
        ("file:/shared/100% of pages#1", "file:/shared/100%25%20of%20pages%231"),
    ],
)
def test_converts_archive_paths_to_pyarrow_uris(folder, uri):
    assert arrow_uri(folder) == uri
