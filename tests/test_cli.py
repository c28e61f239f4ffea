"""The command line checks its arguments before any Spark work."""

import pytest

from zoneflow.__main__ import parse


def test_known_dataset_parses():
    args = parse(["--dataset", "games", "--lake", "/tmp/lake", "--stage", "silver", "--load-type", "IL"])
    assert args.spec.name == "games" and args.stage == "silver"


@pytest.mark.parametrize(
    "argv",
    [
        ["--dataset", "unknown", "--lake", "/x"],
        ["--dataset", "games", "--lake", "/x", "--load-type", "fl"],
        ["--dataset", "games", "--lake", "/x", "--run-date", "2021-13-01"],
    ],
)
def test_bad_arguments_raise(argv):
    with pytest.raises(ValueError):
        parse(argv)


def test_bad_stage_exits():
    with pytest.raises(SystemExit):
        parse(["--dataset", "games", "--lake", "/x", "--stage", "platinum"])


def test_all_stages_from_the_command_line(spark, tmp_path):
    """Made-up landing files for every GAMES table, run through all three zones by the command line."""
    from zoneflow.__main__ import main

    files = {
        "Athletes": "PersonName;Country;Discipline;createdDate;lastModifiedDate\nAda;Norland;Judo;2026-01-01T00:00:00Z;\n",
        "Coaches": "Name;Country;Discipline;Event;createdDate;lastModifiedDate\nEli;Norland;Judo;;;\n",
        "EntriesGender": "Discipline;Female;Male;Total\nJudo;1;2;3\n",
        "Medals": "Team_Country;Gold;Silver;Bronze;Total\nNorland; 07;1;0;8\n",
        "Teams": "TeamName;Country;Discipline;Event;Size;Budget;Rating;Active;Founded;SeenAt;createdDate;lastModifiedDate\n"
        "Otters;Norland;Judo;Open;8;3000000000;1.5;true;2001-02-03;2026-07-01T10:00:00Z;;\n",
    }
    root = tmp_path / "lake"
    for table, text in files.items():
        folder = root / "LandingZone" / "games" / table
        folder.mkdir(parents=True)
        (folder / "export.csv").write_text(text)
    argv = ["--dataset", "games", "--lake", str(root), "--stage", "all", "--run-ts", "2026-07-16T10:00:00+00:00"]
    assert main(argv) == 0
    medals = spark.table("silver_db_games.Medals").collect()
    assert [(r.Team_Country, r.Gold, r.Total) for r in medals] == [("Norland", 7, 8)]
    gold = spark.read.parquet(str(root / "GoldZone" / "games" / "TopCountriesGold")).collect()
    assert [tuple(r) for r in gold] == [("Norland", 7)]
