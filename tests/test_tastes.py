"""Tests comparing genre affinities computed with and without a bound on profile size."""

import re

from reelkin.operators.taste import genre_affinities, pack_tastes
from reelkin.queries.folder import DataFolder
from tests.helpers import collect_sorted_rows


def test_bounded_profiles_give_same_affinities_without_shuffling_by_genre(
    spark, awkward_dir, capsys
):
    recommender = DataFolder(spark, awkward_dir).recommender()
    affinities = genre_affinities(
        recommender.profiles, recommender.movies, recommender.settings.profile_size
    )
    pack_tastes(recommender.matrix.means, affinities).explain()
    assert not re.search(r"hashpartitioning\([^)]*genre", capsys.readouterr().out)
    assert collect_sorted_rows(affinities) == collect_sorted_rows(
        genre_affinities(recommender.profiles, recommender.movies)
    )
