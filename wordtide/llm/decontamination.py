"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Questions, answers and documents are normalised the same way: A-Z is lowercased, and words are runs
of ASCII letters, digits and non-ASCII characters. Every sliding window of words in a benchmark item
is added to the automaton, which then scans each text once. Matches are mapped back to offsets in
the original text. Documents are neither shuffled nor materialized.

A benchmark too large for one worker's memory is split into shards, each with its own automaton. All
scans but the last then materialize only their matches, which a single join passes to the last scan.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from wordtide.llm.batches import BatchTransform, as_objects, with_computed_columns
from wordtide.llm.documents import row_key, unique_column_name, whole_text
from wordtide.sources.scratch import materialize

WINDOW_WORDS = 10
# The automaton uses up to about 50 bytes per character of its windows, in every Python worker.
MAX_AUTOMATON_CHARS = 5_000_000

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BETWEEN_WORDS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISING = bytes.maketrans(
    string.ascii_uppercase.encode() + _BETWEEN_WORDS,
    string.ascii_lowercase.encode() + b" " * len(_BETWEEN_WORDS),
)
_SPAN_FIELDS = ["first_word", "end_word", "start", "end"]
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)
_FINDINGS_SQL = (
    "struct<n_words long, n_hit long, item_ids array<string>,"
    " spans array<struct<first_word long, end_word long, start long, `end` long>>>"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_automaton_chars: int = MAX_AUTOMATON_CHARS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to every document.

    ``items`` has an ``item_id`` and ``text_columns``, such as a question and an answer. Windows
    never cross columns, and a passage shorter than a window counts as one window. ``n_hit`` counts
    the words covered by any matching window. ``item_ids`` are sorted strings. ``spans`` are the
    contiguous ranges of matched words, as end-exclusive word indices and character offsets.

    Null texts have no words. Duplicate items are allowed. An item with a null id still matches but
    is omitted from ``item_ids``. Benchmarks exceeding ``max_automaton_chars`` are sharded across
    several scans, with the same result.
    """
    findings_col = unique_column_name(docs, "found")
    scanned = _scan(
        docs, findings_col, items, text_columns, window_words, max_automaton_chars
    )
    columns = {name: col(findings_col)[name] for name in _FINDINGS_TYPE.names}
    return scanned.withColumns({**columns, "contaminated": columns["n_hit"] > 0}).drop(
        findings_col
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_automaton_chars: int = MAX_AUTOMATON_CHARS,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, leaving the schema unchanged."""
    findings_col = unique_column_name(docs, "found")
    scanned = _scan(
        docs, findings_col, items, text_columns, window_words, max_automaton_chars
    )
    return scanned.filter(col(findings_col)["n_hit"] == 0).drop(findings_col)


def _scan(
    docs: DataFrame,
    findings_col: str,
    items: DataFrame,
    text_columns: Sequence[str],
    window_words: int,
    max_automaton_chars: int,
) -> DataFrame:
    *earlier, last = _build_scanner_factories(
        items, text_columns, window_words, max_automaton_chars
    )
    df = (
        _with_hits(docs, findings_col, earlier)
        if earlier
        else docs.withColumn(findings_col, _null_hits())
    )
    return with_computed_columns(
        df, [whole_text(), col(findings_col)], last, f"{findings_col} {_FINDINGS_SQL}"
    )


def _build_scanner_factories(
    items: DataFrame,
    text_columns: Sequence[str],
    window_words: int,
    max_automaton_chars: int,
) -> Iterator[Callable[[], BatchTransform]]:
    """Yield one factory per shard of passages, which a task calls to build that shard's scanner."""
    passage = explode(array(*map(whole_text, text_columns))).alias("passage")
    passages = items.select(col("item_id").cast("string"), passage).distinct()
    n_bytes = passages.agg(F.sum(octet_length("passage") + 1)).first()[0] or 0
    n_shards = 1 + n_bytes * window_words // max_automaton_chars
    for shard_id in range(n_shards):
        shard = passages.filter(
            pmod(xxhash64("item_id", "passage"), lit(n_shards)) == shard_id
        )
        shard_bc = items.sparkSession.sparkContext.broadcast(
            [tuple(row) for row in shard.collect()]
        )
        yield lambda shard_bc=shard_bc: partial(
            _scan_texts, _build_automaton(shard_bc.value, window_words)
        )


def _with_hits(
    docs: DataFrame, name: str, factories: list[Callable[[], BatchTransform]]
) -> DataFrame:
    """Add an array of findings from the scanners that matched each document, or null if none did."""
    keyed = docs.select(row_key().alias("key"), "text")
    inputs = [whole_text(), _null_hits()]
    schema = f"found {_FINDINGS_SQL}"
    scans = (
        with_computed_columns(keyed, inputs, factory, schema, drop=["text"])
        for factory in factories
    )
    hits = reduce(
        DataFrame.union, (materialize(scan.filter("found.n_hit > 0")) for scan in scans)
    )
    join_key = unique_column_name(docs, "key")
    hits_by_key = materialize(
        hits.groupBy("key").agg(collect_set("found")).toDF(join_key, name)
    )
    return (
        docs.withColumn(join_key, row_key())
        .join(hits_by_key, join_key, "left")
        .drop(join_key)
    )


def _null_hits() -> Column:
    return lit(None).cast(f"array<{_FINDINGS_SQL}>")


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALISING).split()


def _to_search_string(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so only whole words match. Uses one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automaton(
    passages: list[tuple[str | None, str]], window_words: int
) -> ahocorasick.Automaton:
    """Build an automaton mapping each window to its word count and the ids of items containing it."""
    items_by_window = defaultdict(set)
    for item_id, passage in passages:
        words = _tokenize(passage)
        for start in range(max(len(words) - window_words + 1, bool(words))):
            items_by_window[_to_search_string(words[start : start + window_words])].add(
                item_id
            )
    automaton = ahocorasick.Automaton()
    for window, item_ids in items_by_window.items():
        automaton.add_word(
            window, (window.count(" ") - 1, frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _scan_texts(
    automaton: ahocorasick.Automaton, texts: pa.Array, earlier: pa.Array
) -> list[pa.Array]:
    """Scan each text with the automaton and merge in the findings of earlier scans."""
    findings = []
    for text, prior_findings in zip(as_objects(texts), earlier.to_pylist()):
        words = _tokenize(text)
        word_spans, item_id_sets = [], set()
        for first_word, end_word, item_ids in _iter_matches(automaton, words):
            _merge_span(word_spans, first_word, end_word)
            item_id_sets.add(item_ids)
        if prior_findings:
            prior_spans = [span for scan in prior_findings for span in scan["spans"]]
            all_spans = word_spans + [
                (span["first_word"], span["end_word"]) for span in prior_spans
            ]
            word_spans = []
            for first_word, end_word in sorted(all_spans, key=lambda span: span[1]):
                _merge_span(word_spans, first_word, end_word)
            item_id_sets.update(frozenset(scan["item_ids"]) for scan in prior_findings)
        spans = list(_with_char_offsets(text, word_spans))
        n_hit = sum(end - first for first, end in word_spans)
        findings.append((len(words), n_hit, sorted(set().union(*item_id_sets)), spans))
    return [pa.array(findings, _FINDINGS_TYPE)]


def _iter_matches(
    automaton: ahocorasick.Automaton, words: list[bytes]
) -> Iterator[tuple[int, int, frozenset[str]]]:
    text = _to_search_string(words)
    prev_end = 0
    n_words = 0
    for match_end, (length, item_ids) in automaton.iter(text) if len(automaton) else ():
        n_words += text.count(" ", prev_end, match_end)
        prev_end = match_end
        yield n_words - length, n_words, item_ids


def _merge_span(spans: list[tuple[int, int]], first: int, end: int) -> None:
    """Append a span, merging overlapping or adjacent ones. It must not end before any existing span."""
    while spans and spans[-1][1] >= first:
        first = min(first, spans.pop()[0])
    spans.append((first, end))


def _with_char_offsets(
    text: str, spans: list[tuple[int, int]]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each word span with its start and end character offsets in the original text."""
    words, n_consumed = _WORD.finditer(text), 0
    for first, end in spans:
        first_match = next(islice(words, first - n_consumed, None))
        last_match = (
            next(islice(words, end - first - 2, None))
            if end - first > 1
            else first_match
        )
        n_consumed = end
        yield first, end, first_match.start(), last_match.end()
