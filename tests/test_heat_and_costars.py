"""Heat waves and co-star suggestions on small invented tables."""

import datetime as dt

from presslab.plans.graph import suggest_costars
from presslab.plans.tabular import heat_waves
from presslab.sources.tables import SCHEMAS


def test_heat_wave_crosses_months_and_ends_at_gaps(spark):
    def reading(station, date, value, kind="TMAX", flag=None):
        return (station, date, kind, value, None, flag, None, None)

    rows = [reading("a", d, 300.0) for d in (20200630, 20200701, 20200702, 20200702)]
    rows += [reading("a", 20200702, 345.0), reading("a", 20200703, 299.0), reading("a", 20200704, 310.0)]
    # A failed check, a missing value, an impossible date and another measure don't fill the gap.
    rows += [reading("b", 20200730, 310.0), reading("b", 20200731, 310.0), reading("b", 20200801, 350.0, flag="X"),
             reading("b", 20200801, float("nan")), reading("b", 20200732, 310.0), reading("b", 20200801, 320.0, "TMIN"),
             reading("b", 20200802, 310.0)]
    got = heat_waves(spark.createDataFrame(rows, SCHEMAS["readings"])).collect()
    assert [tuple(r) for r in got] == [("a", dt.date(2020, 6, 30), dt.date(2020, 7, 2), 3, 34.5)]


def test_costars_are_counted_once_over_several_films(spark):
    # Invented cast: film -> people.  1 is the target, 2 and 3 are co-stars.
    casts = {100: [1, 2, 3], 101: [2, 3, 4], 102: [2, 4, 5], 103: [5, 6]}
    nodes = [(n, ["Person"], "A" if n == 1 else f"p{n}", None, None, None, None, None) for n in range(1, 7)]
    nodes += [(f, ["Movie"], None, None, None, "Same title", None, None) for f in casts]
    links = [(p, f) if (p + f) % 2 else (f, p) for f, people in casts.items() for p in people] + [(2, 102)]
    edges = [(i, a, b, "ACTED_IN", None, None, None) for i, (a, b) in enumerate(links)] + [(99, 1, 103, "LIKES", None, None, None)]
    got = suggest_costars(spark.createDataFrame(nodes, SCHEMAS["graph_nodes"]),
                          spark.createDataFrame(edges, SCHEMAS["graph_edges"]), "A").collect()
    assert [tuple(r) for r in got] == [(1, 4, "p4", 2), (1, 5, "p5", 1)]
