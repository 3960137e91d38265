"""Tests against hand-computed results for a synthetic dataset of three raw files with thirteen ratings."""

import pytest

from reelvotes import cli
from reelvotes.operators import analyses
from reelvotes.operators.votes import latest_votes, movie_totals
from reelvotes.queries import all_queries
from reelvotes.recommend.collaborative import (
    recommend_collaborative,
    find_similar_users,
)
from reelvotes.sources.dataset import Dataset
from tests.compare import assert_same_rows, collect_rows

FILES = {
    "movies.dat": [
        "1::Alpha (1990)::Action|Drama",
        "2::Beta: The Return (1992)::Action",
        "3::Café Noir (1995)::Drama",
        "4::Delta's Day (1998)::Children's|Comedy",
        "5::Echo (2000)::Drama|Comedy",
        "6::Unrated (2001)::Western",
    ],
    "users.dat": [
        "1::F::1::10::01234",
        "2::M::25::12::55555-1234",
        "3::M::56::13::99999",
        "4::F::35::1::20002",
        "5::M::18::4::30003",
    ],
    "ratings.dat": [
        *["1::1::5::978307199", "1::2::2::978307200"],
        *["2::1::4::965000000", "2::3::5::965000001", "2::4::3::965000002"],
        *[
            "3::1::5::1010000000",
            "3::3::4::1010000001",
            "3::4::4::1010000002",
            "3::5::4::1010000003",
        ],
        *[
            "4::1::1::970000000",
            "4::2::5::970000001",
            "4::3::1::970000002",
            "4::99::3::970000003",
        ],
    ],
}


def write_files(directory, files):
    for name, lines in files.items():
        (directory / name).write_text("\n".join(lines), encoding="latin-1")


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    write_files(raw_dir, FILES)
    return Dataset(spark, str(raw_dir))


def test_genre_summary_is_sorted_and_rounds_half_up(site):
    summary_df = analyses.genre_rating_summary(movie_totals(site.ratings), site.movies)
    assert collect_rows(summary_df) == [
        ("Drama", 8, 3.63),
        ("Action", 6, 3.67),
        ("Comedy", 3, 3.67),
        ("Children's", 2, 3.5),
    ]


def test_controversial_movies(site):
    ranked_df = analyses.controversial_movies(
        movie_totals(site.ratings), site.movies, min_votes=3
    )
    assert collect_rows(ranked_df.select("rank", "movie_id", "rating_stddev")) == [
        (1, 3, 1.7),
        (2, 1, 1.64),
    ]


def test_cli_lists_queries(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_cli_runs_job(spark, site, tmp_path):
    cli.run(
        spark, cli.parse_arguments(["job", "quarantine", site.folder, str(tmp_path)])
    )
    expected_rejects = [
        ("movies", "lenient", FILES["movies.dat"][1]),
        ("users", "strict", FILES["users.dat"][1]),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("reason"),
        expected_rejects,
    )


def test_cli_overwrites_text_output_only_with_replace_flag(spark, site, tmp_path):
    command = ["job", "genre-count", site.folder, str(tmp_path)]
    cli.run(spark, cli.parse_arguments(command))
    with pytest.raises(FileExistsError):
        cli.run(spark, cli.parse_arguments(command))
    cli.run(spark, cli.parse_arguments([*command, "--replace"]))


@pytest.mark.parametrize(
    ("reader", "joined_votes"), [("split", 12), ("lenient", 10), ("strict", 9)]
)
def test_cli_runs_sql_with_selected_reader(spark, site, tmp_path, reader, joined_votes):
    statement = "SELECT count(*) AS votes FROM ratings JOIN movies USING (movie_id) JOIN users USING (user_id)"
    output_dir = str(tmp_path / "result")
    cli.run(
        spark,
        cli.parse_arguments(
            ["sql", statement, site.folder, "--reader", reader, "--output", output_dir]
        ),
    )
    assert collect_rows(spark.read.parquet(output_dir)) == [(joined_votes,)]


@pytest.mark.parametrize(
    ("job", "folder", "lines"),
    [
        ("top-movies", "top_movies", []),
        ("cooccurrence", "cooccurrence", ["1\t2\t2", "1\t3\t3", "1\t4\t2"]),
    ],
)
def test_cli_runs_single_text_job(spark, site, tmp_path, job, folder, lines):
    cli.run(spark, cli.parse_arguments(["job", job, site.folder, str(tmp_path)]))
    output_lines = sorted(
        line
        for part in tmp_path.glob(f"{folder}/part-*")
        for line in part.read_text().splitlines()
    )
    assert (tmp_path / folder / "_SUCCESS").exists() and output_lines[:3] == lines


@pytest.mark.parametrize(
    ("options", "expected"),
    [([], [(1, 3)]), (["--user", "4", "--user", "404"], [(4, 5)])],
)
def test_cli_recommends_for_target_users_from_raw_files(
    spark, tmp_path, options, expected
):
    likes = [
        (first_user + offset, movie)
        for first_user, movies in [(10, (1, 3)), (20, (6, 5))]
        for offset in range(5)
        for movie in movies
    ]
    rating_lines = [f"{user}::{movie}::5::0" for user, movie in [*likes, (4, 6)]]
    write_files(tmp_path, FILES | {"ratings.dat": FILES["ratings.dat"] + rating_lines})
    cli.run(
        spark,
        cli.parse_arguments(
            ["job", "recommendations", str(tmp_path), str(tmp_path / "out"), *options]
        ),
    )
    assert (
        collect_rows(
            spark.read.parquet(f"{tmp_path}/out/collaborative").select(
                "target_id", "movie_id"
            )
        )
        == expected
    )
