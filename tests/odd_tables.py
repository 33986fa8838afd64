"""Deliberately corrupted copies of the sample tables. All edge-case values are synthetic."""

import datetime
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.sources.schemas import TABLE_SCHEMAS

UNIQUE_COLUMNS = {"line_no", "doc_id", "c_custkey", "o_orderkey", "p_partkey"}
NON_NULL_COLUMNS = UNIQUE_COLUMNS | {
    "loaded_on",
    "row_id",
    "file_name",
    "line_text",
    "l_orderkey",
}
# To simulate skew, one value fills about a third of the rows in each of these columns.
HOT_KEY_COLUMNS = {
    "play_facts": ["user_id", "content_id"],
    "user_dynamic_dim": ["user_id"],
    "subscription_facts": ["offer_id"],
    "retail_rows": ["order_id", "customer_id"],
    "taxi_trips": ["pickup_zone", "fare"],
    "transit_calls": ["run_id"],
    "lineitem": ["l_partkey"],
}

INVALID_NUMBERS = ["1e999", "NaN", "1d", "0x10", "1,2,3", "٣"]
NUMBERS = ["", " ", '""', "+.5", "5.", "1,5e1", "\t7\n", *INVALID_NUMBERS]
TEXTS = ["", " ", "\r\n\r", "a\x0bb\x0cc d e", "\U00010400" * 4 + " x", '\\N "q" \\t']
ATTRIBUTES = [
    "",
    "Inconnu",
    ' "Inconnu"\t',
    "inconnu",
    "a - b",
    'x"y',
    "\x01é\x1f",
    "\u00a0",
]
US_DATES = [
    "2/30/2023",
    "02/29/2024",
    "1/5/23",
    "13/1/2023",
    "1/5/2023\n",
    " 1/5/2023",
    "",
]
NAMES = ["", " ", "9", "10", "é", "Z", "\uff5e", "\U0001f600", "a - b", "a\tb"]
EDGE_CASE_VALUES = {
    "play_date": [
        "20240230",
        "2024-2-3",
        "20240229",
        "2024-0229",
        "20240101\n",
        "19991231",
        "",
    ],
    "loaded_on": [datetime.date.min],
    "play_minute": [-1, 0, 1439, 1440],
    "duration_sec": NUMBERS,
    "revenue_usd": NUMBERS,
    "nb_stream": [0, -1, 2**31 - 1],
    "country": ATTRIBUTES,
    "age_band": ATTRIBUTES,
    "genre": ATTRIBUTES,
    "offer_type": ATTRIBUTES,
    "continent": ATTRIBUTES,
    "order_date": US_DATES,
    "ship_date": US_DATES,
    "order_id": NAMES,
    "customer_id": NAMES,
    "customer_name": NAMES,
    "product_id": NAMES,
    "state": NAMES,
    "station": NAMES,
    "line_name": NAMES,
    "vehicle_mode": [" TRAM ", "bus\t", "", "Bus"],
    "stop_seq": [-(2**31), 0, 2**31 - 1],
    "day_no": [-400, 0, 9000],
    "fare": [
        Decimal("9999999.99"),
        Decimal("-9999999.99"),
        Decimal("0.00"),
        Decimal("256.00"),
    ],
    "pickup_ts": [
        datetime.datetime(1969, 12, 31, 23, 45),
        datetime.datetime(2018, 3, 11, 2, 30),
    ],
    "departure_ts": [
        datetime.datetime(2024, 3, 10, hour, 30, 0, 250000) for hour in (1, 2, 3)
    ],
    "text": TEXTS,
}


def write_edge_case_tables(source, target, seed=1):
    """Copy the tables, adding nulls, duplicates, hot keys, edge-case values and malformed lines."""
    rng = random.Random(seed)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        records = table.to_pylist()
        hot_keys = {
            column: records[0][column] for column in HOT_KEY_COLUMNS.get(name, [])
        }
        for record in records:
            _corrupt_record(record, hot_keys, rng)
        if not UNIQUE_COLUMNS & set(table.column_names):
            records += rng.choices(records, k=len(records) // 10)
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), target / f"{name}.parquet"
        )


def write_empty_tables(source, target):
    """Write empty tables with the same schemas as the source tables."""
    for name in TABLE_SCHEMAS:
        schema = pq.read_schema(source / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target / f"{name}.parquet")


def _corrupt_record(record, hot_keys, rng):
    for column in record:
        draw = rng.random()
        if column in hot_keys and draw > 2 / 3:
            record[column] = hot_keys[column]
        elif column not in NON_NULL_COLUMNS and draw < 0.04:
            record[column] = None
        elif column in EDGE_CASE_VALUES and draw < 0.15:
            record[column] = rng.choice(EDGE_CASE_VALUES[column])
        elif column == "line_text" and draw < 0.3:
            record[column] = _corrupt_line(record[column], rng)


def _corrupt_line(line, rng):
    pos = rng.randint(0, len(line))
    extra_chars = rng.choice([",", '"', '""', "|", " ", "\t", ".", "-", "e1", "\u2028"])
    noise = rng.choice(
        ["", "  ", "SQL> SELECT 1, 2;", "3 lignes selectionnees.", "|", ",,"]
    )
    return rng.choice(
        [line[:pos], line[:pos] + extra_chars + line[pos:], line + extra_chars, noise]
    )
