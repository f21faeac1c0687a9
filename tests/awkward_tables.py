"""Edge-case variants of the input tables: empty, all-null and corrupted."""

import math
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.schemas import SCHEMAS

# Key columns: non-null and, except for ``kind``, unique.
KEYS = {
    "lookups": ("code", "kind"),
    "players": ("id",),
    "talks": ("talk_id",),
    "adverts": ("id",),
    "flats": ("id",),
}

# Synthetic malformed and boundary values, by data type.
ODD_VALUES = {
    pa.string(): [
        *(
            "",
            " ",
            "-",
            "n/d",
            "mid",
            "niche",
            "NaN",
            "1e3",
            "12\n",
            "+5.50",
            "2006.5",
            "9" * 400,
        ),
        *(
            "2014-02-30",
            "1500-01-01",
            " 2012-01-01",
            "Средний счёт: 1 2 3, 4 или 5",
            "#",
            "\\",
        ),
        *('a,b;"c"\r\nd\re', '"', "\N{NO-BREAK SPACE}ÉCOLE\t", "\N{GRINNING FACE}"),
    ],
    pa.float64(): [math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5, 30.5, 4e9],
    pa.int32(): [0, -1, 2, 2**31 - 1],
    pa.int64(): [0, -1],
    pa.date32(): [
        date.min,
        date(1600, 3, 1),
        date(2021, 6, 30),
        date(2200, 1, 1),
        date.max,
    ],
}


def _copy_tables(source: str, target: Path, transform) -> str:
    for name in SCHEMAS:
        path = Path(source, f"{name}.parquet")
        if path.exists():
            pq.write_table(transform(name, pq.read_table(path)), target / path.name)
    return str(target)


def write_empty(source: str, target: Path) -> str:
    """Write an empty copy of every table."""
    return _copy_tables(source, target, lambda name, table: table.slice(0, 0))


def write_blank(source: str, target: Path) -> str:
    """Copy every table with all non-key columns set to null."""

    def nullify_non_key_columns(name: str, table: pa.Table) -> pa.Table:
        rows = (
            table.select(KEYS[name]).to_pylist() if name in KEYS else [{}] * len(table)
        )
        return pa.Table.from_pylist(rows, table.schema)

    return _copy_tables(source, target, nullify_non_key_columns)


def write_corrupted(source: str, target: Path, seed: int = 1) -> str:
    """Copy every table with random bad values, adding duplicate rows if it has no unique key."""
    rng = random.Random(seed)

    def corrupt(name: str, table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        if name not in KEYS:
            rows += [dict(row) for row in rng.choices(rows, k=len(rows) // 8)]
        for row in rows:
            for field in table.schema:
                if field.name not in KEYS.get(name, ()) and rng.random() < 0.02:
                    row[field.name] = rng.choice(
                        [None, *ODD_VALUES.get(field.type, [])]
                    )
        if name not in KEYS:
            rows += rng.choices(rows, k=len(rows) // 8)
        return pa.Table.from_pylist(rows, table.schema)

    return _copy_tables(source, target, corrupt)
