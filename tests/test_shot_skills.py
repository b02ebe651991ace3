"""Expected makes and players' own zones against numpy over the same shots."""

import numpy as np
import pytest

from streetcourt.plans import shot_skills, shots


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_one_result_for_all_shots_is_every_chance(spark):
    for fgm in (0, 1):
        same = spark.createDataFrame([(5.0, 3.0, fgm), (7.0, 4.0, fgm)], "shot_dist double, shot_clock double, fgm int")
        assert [r[0] for r in same.select(shot_skills.hit_chance(same)).collect()] == [fgm, fgm]
    none = same.limit(0)
    assert none.select(shot_skills.hit_chance(none)).count() == 0


def _own_zones(points, made):
    centers, before = np.array(shot_skills.ZONE_STARTS), None
    for _ in range(20):
        distances = np.sqrt(((points[:, None] - centers) ** 2).sum(2))
        nearest = (distances - distances.min(1, keepdims=True) < 1e-9).argmax(1)
        if before is not None and (nearest == before).all():
            break
        before = nearest
        centers = np.array([points[nearest == j].mean(0) if (nearest == j).any() else c for j, c in enumerate(centers)])
    found = [(j, *centers[j], made[nearest == j].sum(), (nearest == j).sum()) for j in np.unique(nearest)]
    best = max(found, key=lambda z: (z[4] / z[5], z[5], -z[0]))
    return [(*z, z[4] / z[5], z is best) for z in found]


def test_defender_strength_matches_rounds_in_plain_python(spark, tables_dir):
    pairs = [tuple(r)[:4] for r in shots.pair_hit_rates(spark, tables_dir).select("player_name", "closest_defender", "made", "attempts").collect()]
    skill, ease = {p[0]: 1.0 for p in pairs}, {p[1]: 1.0 for p in pairs}
    for _ in range(20):
        for rating, other, own, met in ((skill, ease, 0, 1), (ease, skill, 1, 0)):
            made, expected = dict.fromkeys(rating, 0), dict.fromkeys(rating, 0.0)
            for pair in pairs:
                made[pair[own]] += pair[2]
                expected[pair[own]] += pair[3] * other[pair[met]]
            rating.update({name: made[name] / expected[name] for name in rating if expected[name]})
    attempts = {name: sum(p[3] for p in pairs if p[1] == name) for name in ease}
    mean = sum(ease[name] * attempts[name] for name in ease) / sum(attempts.values())
    found = {r["closest_defender"]: r for r in shot_skills.defender_strength(spark, tables_dir).collect()}
    assert set(found) == set(ease)
    for name, r in found.items():
        assert r["attempts"] == attempts[name]
        assert r["ease"] == pytest.approx(ease[name] / mean, rel=1e-6, abs=1e-12)


def test_blocks_do_not_change_the_nearest_players(spark, small_dir):
    profiles = shot_skills.shot_profiles(spark, small_dir).persist()
    whole, parts = (sorted(map(tuple, shot_skills.nearest_profiles(profiles, 4, size).collect())) for size in (10**6, 40))
    assert whole == parts and whole
