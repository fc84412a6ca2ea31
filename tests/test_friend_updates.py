"""Updated mutual-friend counts against full recounts, on graphs made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException

from plaza.plans import friend_updates


def friend_sets(lines):
    sets: dict[int, set[int]] = {}
    for user, friends in lines:
        sets.setdefault(user, set()).update(int(t) for t in (friends or "").split(",") if t.isdigit())
    return sets


def all_counts(lines):
    f = friend_sets(lines)
    return {(a, b): len(f[a] & f[b]) for a in f for b in f[a] if a < b and a in f.get(b, ())}


def changes(old_lines, new_lines):
    old, new = all_counts(old_lines), all_counts(old_lines + new_lines)
    return sorted((a, b, old.get((a, b), -1), n) for (a, b), n in new.items() if old.get((a, b)) != n)


def found(df):
    return sorted((r.user_a, r.user_b, -1 if r.old_count is None else r.old_count, r.new_count) for r in df.collect())


def random_lines(rng, users, count, popular=None):
    lines = [(rng.choice(users), ",".join(map(str, rng.choices(users, k=rng.randint(0, 6))))) for _ in range(count)]
    if popular:  # a third of all users and the popular one list each other
        lines += [(u, str(popular)) for u in users[::3]] + [(popular, ",".join(map(str, users[::3])))]
    return lines


@pytest.mark.parametrize("seed", [1, 2])
def test_changes_equal_the_difference_of_full_counts(spark, make_tables, scratch, seed):
    rng = random.Random(seed)
    first = random_lines(rng, list(range(1, 40)), 60, popular=5) + [(7, None), (8, "x1,,9,9")]
    second = random_lines(rng, list(range(1, 60)), 40, popular=5 if seed == 1 else 6)
    d = make_tables(friend_lists=first, friend_list_updates=second)
    got = friend_updates.mutual_count_changes(spark, d, updated=f"{scratch}/one")
    assert found(got) == changes(first, second)
    stored = {(r.user_a, r.user_b): r.mutual_count for r in spark.read.parquet(f"{scratch}/one/pair_counts").collect()}
    assert stored == all_counts(first + second)
    listed = {(r.user_id, r.friend_id) for r in spark.read.parquet(f"{scratch}/one/friends").collect()}
    assert listed == {(u, v) for u, f in friend_sets(first + second).items() for v in f}

    # The next delivery starts from the stored state, not from the lines.
    third = random_lines(rng, list(range(1, 60)), 30)
    d = make_tables(friend_list_updates=third)
    got = friend_updates.mutual_count_changes(spark, d, stored=f"{scratch}/one", updated=f"{scratch}/two")
    assert found(got) == changes(first + second, third)
    with pytest.raises(AnalysisException):
        friend_updates.mutual_count_changes(spark, d, stored=f"{scratch}/one", updated=f"{scratch}/two")


def test_repeated_lines_change_nothing(spark, make_tables, scratch):
    lines = random_lines(random.Random(3), list(range(1, 30)), 50)
    d = make_tables(friend_lists=lines, friend_list_updates=lines[::2] + [(2, None), (3, "")])
    assert friend_updates.mutual_count_changes(spark, d, updated=f"{scratch}/new").count() == 0
    assert spark.read.parquet(f"{scratch}/new/pair_counts").count() == len(all_counts(lines))
