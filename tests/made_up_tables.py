"""Small test tables of edge-case rows. All chat text and corrupt bytes are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wordtide.sources.schemas import LANDED_TABLE_SCHEMAS

START = datetime(2025, 3, 3, tzinfo=UTC)

EDGE_CASE_WORDS = [
    *("red", "Red", "red,", "«red»", "...", "ação", "ação", "😀", "￮", "null"),
    *(
        "tab\there",
        "line\nbreak",
        "no break",
        'qu"ote',
        "back\\slash",
        "it's",
        "nul\x00",
    ),
    *("007", "${x}", "%s", "�", "x" * 256, "y" * 257, "😀" * 256, "😀" * 257),
]
WORDS = ["hot", *EDGE_CASE_WORDS, *(f"w{i}" for i in range(150))]
AUTHORS = ["bot", "Bot", "bot ", "", None, "ana", "rui", "loud", "loud", "loud"]
EDGE_CASE_NAMES = [
    "",
    "a/b",
    "A*",
    "ação",
    "x=1",
    "%41",
    "_hidden",
    "007",
    "__HIVE_DEFAULT_PARTITION__",
]
INVALID_UTF8_BYTES = [
    b"\xff",
    b"\x80\x80",
    b"\xf0\x9f\x98",
    b"\xe9",
    b"\xed\xa0\x80",
    b"\xc0\xaf",
]
EDGE_CASE_UPDATES = [
    None,
    b"",
    b"{}",
    b"null",
    b"42",
    b'[{"palavra":"hot","count":1}]',
    b'{"palavra":"h\xffot","count":1}',
    b'{"palavra":"hot","count":1} junk',
    b'{"palavra":"hot","count":1}{"palavra":"hot","count":2}',
    b'{"palavra":"hot","count":1,}',
    b'{"palavra":"hot","count":NaN}',
    b'{"palavra":"hot","count":"7"}',
    b'{"palavra":"hot","count":7.0}',
    b'{"palavra":"hot","count":1e2}',
    b'{"palavra":"hot","count":9223372036854775808}',
    b'{"palavra":"hot","count":null}',
    b'{"palavra":"","count":3}',
    b'{"palavra":true,"count":3}',
    b'{"Palavra":"hot","count":3}',
    b"{'palavra':'hot','count':3}",
    b'{"palavra":"hot","count":0}',
    b'{"palavra":"red","count":-5}',
    b'{"palavra":123456789012345678901234567890,"count":4}',
    b'{"palavra":"lost","count":"x","palavra":"kept","count":5}',
    b'{"count":6,"m":{"palavra":"inner","a":1,"a":2},"pal\\u0061vra":"r\\u0065d","":[1,null]}',
    b' {\n"palavra" : " padded " , "count" : 3000000000 }\r\n',
]


def at(**elapsed: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**elapsed)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate every landed table with hot keys, ties, duplicates, nulls and boundary values."""
    rng = random.Random(seed)
    table_names = ["words", "words-b", "wordsets", "word", "Words"]
    table_names += [f"words{name}" for name in EDGE_CASE_NAMES[1:]]
    totals = [None, 0, -3, 1, 1, 1, 2, 2, 7, 50, 3_000_000_000, 2**55 + 1, 2**55 + 2]
    return {
        "chat_messages": _generate_chat_messages(rng),
        "message_log": _generate_message_log(rng),
        "update_log": _generate_update_log(rng),
        "stored_counts": [
            (name, word, rng.choice(totals))
            for name in [*table_names, ""]
            for word in ["", *WORDS]
            if rng.random() < (0.9 if name == "words" else 0.3)
        ],
        "channels": [
            (
                channel_id,
                rng.choice([None, 1, 1, 2, 3]),
                rng.choice([None, "general"]),
                category,
            )
            for channel_id, category in enumerate(
                [None, "unfiled", *EDGE_CASE_NAMES] * 2, start=-8
            )
        ],
        "cloud_saves": [
            (
                save_id,
                rng.choice(EDGE_CASE_NAMES),
                rng.choice(
                    [None, "", "words", "words-", "words_", "words%", "Words", "none"]
                ),
                rng.choice(
                    [None, "avg", "MAX", "max", "max", "sum", "sum", "count", "count"]
                ),
                rng.choice([None, -1, 0, 1, 5, 50, 2**31 - 1]),
                rng.choice([None, False, True]),
            )
            for save_id in range(-10, 60)
        ],
        "word_lists": [
            (list_name, word)
            for list_name in ("muted", "watched", "retired")
            for word in [
                None,
                "",
                "unused",
                "W1! w2 ",
                "red",
                "red",
                *rng.sample(WORDS, 12),
            ]
        ],
        "documents": [(doc_id, _text(rng)) for doc_id in range(30)],
        "conversations": [
            (1, rng.choice(["assistant", "user", None]), _text(rng)) for _ in range(30)
        ],
    }


def write_tables(
    data_dir: Path, tables: dict[str, list[tuple]], n_files: int = 3
) -> str:
    """Write each landed table to Parquet files in random row order; omitted tables are empty."""
    rng = random.Random(0)
    for name, schema in LANDED_TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        rng.shuffle(rows)
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(n_files):
            table = pa.Table.from_pylist(rows[part::n_files], to_arrow_schema(schema))
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def _random_word(rng: random.Random) -> str:
    return "hot" if rng.random() < 1 / 3 else WORDS[int(len(WORDS) * rng.random() ** 2)]


def _text(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", "   ", "hot " * 120])
    return rng.choice([" ", " ", "  "]).join(
        _random_word(rng) for _ in range(rng.randint(1, 9))
    )


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp at or near a quarter hour, so gaps often hit a threshold exactly."""
    day = rng.choice([0, 1, 2, 3, 5, 7, 8, 10, 13, -25_000])
    return at(
        days=day, minutes=15 * rng.randrange(10), microseconds=rng.choice([-1, 0, 0, 1])
    )


def _generate_chat_messages(rng: random.Random) -> list[tuple]:
    link_words = rng.sample([f"link{i}" for i in range(40)], 40)
    texts = [_text(rng) for _ in range(600)] + [" ".join(link_words)] * 3
    rows = []
    for message_id, text in enumerate(texts, start=-50):
        if message_id >= 300:
            reply_to_id = message_id - 1
        else:
            reply_to_id = rng.choice(
                [None, -50, message_id, 9999, rng.randrange(-60, 300)]
            )
        id_fields = (message_id, rng.choice([0, rng.randrange(-10, 16)]))
        sent_at = _random_timestamp(rng)
        redelivered = [
            rng.choice([text, _text(rng)]) for _ in range(rng.choice([0, 0, 2]))
        ]
        for content in [text, *redelivered]:
            delay = timedelta(minutes=rng.choice([-1, 0, 10, 10, 25, 70, 3600]))
            author_fields = (rng.choice(AUTHORS), rng.choice([None, False, True]))
            rows.append(
                (
                    *id_fields,
                    *author_fields,
                    content,
                    reply_to_id,
                    sent_at,
                    sent_at + delay,
                )
            )
    rng.shuffle(rows)
    deliveries = [(2**60 + 3 * i, *row) for i, row in enumerate(rows)]
    return deliveries + rng.sample(deliveries, 50) + deliveries[-1:] * 400


def _generate_message_log(rng: random.Random) -> list[tuple]:
    rows = [(-1000, None, at(days=4))]
    for i in range(-100, 500):
        text = _text(rng)
        payload = None if text is None else text.encode()
        if payload and rng.random() < 0.1:
            position = rng.randrange(len(payload))
            payload = (
                payload[:position] + rng.choice(INVALID_UTF8_BYTES) + payload[position:]
            )
        in_order_ts = at(days=(i + 100) // 45, minutes=15 * rng.randrange(6))
        rows.append(
            (
                7 * i,
                payload,
                min(in_order_ts, rng.choice([in_order_ts, _random_timestamp(rng)])),
            )
        )
    return rows


def _generate_update_log(rng: random.Random) -> list[tuple]:
    rows = [(-500, -1, 0, b"junk"), (1, 99, 0, b"junk")]
    for i in range(-100, 900):
        update = {"palavra": _random_word(rng), "count": rng.randint(1, 30)}
        ensure_ascii = rng.random() < 0.2
        payload = json.dumps(
            update, separators=(",", ":"), ensure_ascii=ensure_ascii
        ).encode()
        run_no = rng.choice([i // 150] * 9 + [max(i // 150 - 2, -1)])
        if i % 10 == 0:
            payload = EDGE_CASE_UPDATES[i // 10 % len(EDGE_CASE_UPDATES)]
        rows.append((2 * i, run_no, rng.randrange(12), payload))
    return rows
