"""Groups of pages, mistyped call signs and dwell-time quantiles, compared with plain algorithms."""

import random

import pytest

from cairn.operators.groups import mutual_groups
from cairn.operators.joins import corrected_lookup
from cairn.plans import dwell_times, links
from oracle import data_dir, duckdb_rows


def groups_by_search(pairs):
    """Each page's group from plain searches along the links and against them."""
    pages = sorted({p for pair in pairs for p in pair})
    ahead, back = {p: set() for p in pages}, {p: set() for p in pages}
    for s, d in pairs:
        ahead[s].add(d)
        back[d].add(s)

    def reach(start, step):
        seen, todo = {start}, [start]
        while todo:
            new = step[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    result = {}
    for page in pages:
        if page not in result:
            group = reach(page, ahead) & reach(page, back)
            result |= {member: (page, len(group)) for member in group}
    return result


def test_groups_of_random_graphs(spark):
    rng = random.Random(7)
    # Several graphs at once, told apart by a letter: sparse, dense, a long way there and back, a one-way chain.
    pairs = [(f"{g}{rng.randrange(n)}", f"{g}{rng.randrange(n)}") for g, n, m in
             [("a", 60, 50), ("b", 60, 75), ("c", 60, 110), ("d", 20, 100), ("é", 9, 12)] for _ in range(m)]
    pairs += [(f"r{i}", f"r{(i + 1) % 30}") for i in range(30)] + [(f"w{i:02}", f"w{i + 1:02}") for i in range(30)]
    found = mutual_groups(spark.createDataFrame(pairs, "src string, dst string").distinct()).collect()
    assert len(found) == len({r.page for r in found})
    assert {r.page: (r.group_page, r.pages) for r in found} == groups_by_search(pairs)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_page_groups_of_tables(spark, scale):
    _, pairs = duckdb_rows("SELECT src_url, dst_url FROM page_links", data_dir(scale), ["page_links"])
    found = links.page_groups(spark, data_dir(scale)).collect()
    assert {r.url: (r.group_url, r.pages) for r in found} == groups_by_search(pairs)


def distance_is_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_mistyped_signs_by_brute_force(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("ABé😀 ") for _ in range(rng.randint(0, 5)))
    keys = {word(): f"land {i}" for i in range(40)}
    signs = [word() for _ in range(600)] + [None, "A" * 5000]
    dim = spark.createDataFrame(list(keys.items()), "key string, label string")
    facts = spark.createDataFrame(list(enumerate(signs)), "id int, sign string")
    expected = []
    for i, sign in enumerate(signs):
        near = [k for k in keys if sign is not None and distance_is_one(sign, k)]
        key = sign if sign in keys else near[0] if len(near) == 1 else None
        expected.append((i, sign, key, keys.get(key, ""), key is not None and key != sign))
    assert sorted(map(tuple, corrected_lookup(facts, "sign", dim, "country").collect())) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dwell_quantiles_stay_within_rank_error(spark, scale):
    _, visits = duckdb_rows("SELECT DISTINCT visit_id, CAST(received_at AS DATE), topic, dwell_ms FROM visits", data_dir(scale), ["visits"])
    rows = dwell_times.daily_dwell_quantiles(spark, data_dir(scale)).collect()
    assert {(r.day, r.topic) for r in rows} == {(day, topic) for _, day, topic, _ in visits} and len(rows) == len({(r.day, r.topic) for r in rows})

    def check(values, num, median, p95):
        assert num == len(values)
        for q, found in ((0.5, median), (0.95, p95)):
            if not values:
                assert found is None
                continue
            assert found in values
            assert sum(v < found for v in values) <= (q + 0.01) * num and sum(v <= found for v in values) >= (q - 0.01) * num

    for r in rows:
        of_topic = [(day, ms) for _, day, topic, ms in visits if topic == r.topic and ms is not None and day <= r.day]
        check([ms for day, ms in of_topic if day == r.day], r.num, r.median, r.p95)
        check([ms for _, ms in of_topic], r.num_to_date, r.median_to_date, r.p95_to_date)
