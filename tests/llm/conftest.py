"""Fixtures for the reference byte-level BPE encoder and corpus tables. All text is synthetic."""

import pytest
import tiktoken

from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, generate_text, write_corpus
from wordtide.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from wordtide.llm.queries import BYTE_BPE_FILE, vocabulary_file


@pytest.fixture(scope="session")
def library():
    ranks = read_ranks(vocabulary_file(BYTE_BPE_FILE))
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS * 5,
        *(f"menu\n{generate_text(60, n % 7)} {n}" for n in range(20)),
    ]
    sources = [None, "", *"abcdefg"]
    urls = [
        None,
        "",
        "no scheme",
        "HTTP://WWW.EXAMPLE.COM/en/",
        "a://net/es/?x",
        "a://b.net",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (n, text, None, sources[n % 9], None) for n, text in enumerate(texts, -3)
        ],
        pages=list(enumerate(urls)),
        labels=[*((n, 1) for n in range(47, 60)), (60, None), (4, 0), (999, 1)],
        benchmark=[
            (10, generate_text(12, 3)),
            (9, "ONE"),
            (9, "menu"),
            (None, "padded"),
            (11, None),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
