import datetime as dt
import math
import random
from collections import Counter
from decimal import Decimal

import pytest
from sluice.jobs.catalog import table
from sluice.operators.suggest import suggest_rules


def expected(df):
    """The rules of a table, from all of its values in lists."""
    rows, rules = df.collect(), {}
    total = len(rows)
    for field in df.schema.fields:
        kind = field.dataType.simpleString()
        if not total or kind.startswith(("struct", "array", "map")):
            continue
        values = [r[field.name] for r in rows]
        filled = [v for v in values if v is not None]
        text, integer = kind == "string", kind in ("int", "bigint", "smallint", "tinyint")
        options = {"not_null": (None, sum(v is None or text and not v.strip() for v in values))}
        if text or integer:
            counts = Counter(map(str, filled))
            if len(filled) > 1:
                options["unique"] = None, sum(n for n in counts.values() if n > 1)
            often = sorted(v for v, n in counts.items() if n * 1000 >= total)
            if 1 <= len(often) <= 10 and all(v.strip() and "," not in v for v in often):
                options["in_set"] = ",".join(often), len(filled) - sum(counts[v] for v in often)
        kept = {k: v for k, v in options.items() if v[1] * 100 <= total}
        if not text and not {"unique", "in_set"} & set(kept) and (integer or kind == "double" or kind.startswith("decimal")):
            place = lambda v: math.inf if v != v else v
            order, most = sorted(map(place, filled)), total // 200
            if len(order) > most:
                low, high = order[most], order[-1 - most]
                if not math.isinf(low) and not math.isinf(high):
                    low, high = math.floor(low), math.ceil(high)
                    kept["range"] = f"{low},{high}", sum(v < low or v > high for v in order)
        rules |= {(field.name, k): v for k, v in kept.items()}
    return rules


def found(df):
    rows = df.collect()
    rules = {(r.column_name, r.rule_kind): (r.rule_arg, r.failed) for r in rows}
    assert len(rules) == len(rows)
    return rules


def mixed(n, seed):
    """Rows made up to lie close to the limits of each kind of rule."""
    r = random.Random(seed)
    odd = lambda share, a, b: a if r.random() < share else b
    return [
        (
            i if i % 150 else 7,
            odd(0.006, None, odd(0.004, " ", r.choice("abc"))),
            odd(0.004, f"rare{i}", r.choice(["x", "y,z"])),
            odd(0.003, math.nan, odd(0.003, -math.inf, r.gauss(0, 40))),
            odd(0.02, math.nan, r.random()),
            odd(0.5, None, Decimal(r.randrange(-9999, 9999)) / 100),
            r.randrange(-500, 500) * 10**14,
            odd(0.01, None, dt.date(2026, 1, 1)),
            None,
            [i],
        )
        for i in range(n)
    ]


LAYOUT = "id int, letter string, list string, size double, open double, price decimal(8,2), large bigint, day date, none double, nested array<int>"


@pytest.mark.parametrize("n", [0, 1, 2, 199, 200, 1000, 3000])
def test_rules_of_made_up_rows(spark, n):
    df = spark.createDataFrame(mixed(n, n), LAYOUT)
    assert found(suggest_rules(df)) == expected(df)
