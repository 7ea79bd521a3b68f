"""Summary of the change history, delete impact and name suggestions against plain versions."""

import random

from netdelta.operators import suggest
from netdelta.operators.impact import Reference, delete_impact
from netdelta.operators.netchange import net_changes

from helpers import as_set


def test_impact_follows_circles_and_ends(spark):
    people = [(1, None), (2, 1), (3, 2), (4, 3), (4, 9), (5, 6), (6, 5), (1, 4), (None, 2)]
    tables = {"person": spark.createDataFrame(people, "id long, boss long"),
              "badge": spark.createDataFrame([(1, 1, 3), (1, 2, None), (1, 1, 2), (2, 1, 5)], "no long, part long, owner long")}
    found = delete_impact(tables, {"person": ["id"], "badge": ["no", "part"]},
                          [Reference("person", "boss", "person"), Reference("badge", "owner", "person")], "person",
                          spark.createDataFrame([(1,)], "key long"))
    assert as_set(found) == {("person", 2, None, 1, 1), ("person", 3, None, 1, 2), ("person", 4, None, 1, 3),
                             ("person", None, None, 1, 2), ("badge", 1, 1, 2, 2)}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_no_close_name_is_missed(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("ABÉ.") for _ in range(rng.randint(1, 9)))
    names, known = {word() for _ in range(60)}, {word() for _ in range(60)}
    table = lambda values: spark.createDataFrame([(v,) for v in values], "name string")
    for distance in (1, 3):
        found = as_set(suggest.close_names(table(names), table(known), distance))
        assert found == {(a, b, _edits(a, b)) for a in names for b in known if _edits(a, b) <= distance}
