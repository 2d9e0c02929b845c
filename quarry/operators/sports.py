"""Baseball statistics: the database's four tables, and the best batting seasons by home runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quarry.sources import catalog
from quarry.sources.files import scan_with_header

BASEBALL_DATABASE = "baseball_stats"
# Names and types of the database's columns, in the order in which the text files hold them.
BASEBALL_TABLES = {
    "master": """
        lahmanID int, playerID string, managerID string, hofID string, birthYear int, birthMonth int, birthDay int,
        birthCountry string, birthState string, birthCity string, deathYear int, deathMonth int, deathDay int,
        deathCountry string, deathState string, deathCity string, nameFirst string, nameLast string, nameNote string,
        nameGiven string, nameNick string, weight int, height double, bats string, throws string, debut string,
        finalGame string, college string, lahman40ID string, lahman45ID string, retroID string, holtzID string,
        bbrefID string""",
    "teams": """
        yearID int, lgID string, teamID string, franchID string, divID string, rank int, games_played int,
        games_played_home int, wins int, losses int, div_win string, wild_card_win string, league_win string,
        ws_win string, runs_scored int, at_bats int, hits_by_batters int, doubles int, triples int, homeruns int,
        walks_by_batters int, strikeouts_batter int, stolen_bases int, caught_stealing int, hit_by_pitch int,
        sacrifice_flies int, opp_runs int, earned_runs_allowed int, earned_runs_avg double, complete_games int,
        shutouts int, saves int, outs_pitched int, hits_allowed int, homeruns_allowed int, walks_allowed int,
        strikeouts_pitcher int, errors int, double_plays int, fielding_pct double, name string, park string,
        attendance int, BPF int, PPF int, teamIDBR string, teamIDlahman45 string, teamIDretro string""",
    "batting": """
        playerID string, yearID int, stint int, teamID string, lgID string, games int, games_as_batter int,
        at_bats int, runs int, hits int, doubles int, triples int, homeruns int, runs_batted_in int,
        stolen_bases int, caught_stealing int, base_on_balls int, strikeouts int, intentional_walks int,
        hit_by_pitch int, sacrifice_hits int, sacrifice_flies int, grounded int, old_version_games int""",
    "salaries": "yearID int, teamID string, lgID string, playerID string, salary double",
}

# Column layouts of the batting and player files, bound by position.
BATTING_SCHEMA = StructType([StructField("playerID", StringType()),
                             StructField("yearID", IntegerType()),
                             StructField("homeruns", IntegerType())])
MASTER_SCHEMA = StructType([StructField("playerID", StringType()),
                            StructField("nameFirst", StringType()),
                            StructField("nameLast", StringType())])


def top_home_runs(batting: DataFrame, master: DataFrame, k: int = 50) -> DataFrame:
    """The k batting rows with the most home runs, with player names; a player may appear
    several times (one row per season and stint). Ties by id, year and names, NULLs last."""
    rows = batting.where(F.col("homeruns").isNotNull()).join(
        (master.select("playerID", "nameFirst", "nameLast")), "playerID")
    return (rows.select("playerID", "nameFirst", "nameLast", "homeruns", "yearID")
            .orderBy(F.desc("homeruns"), *[F.asc_nulls_last(c) for c in
                                            ("playerID", "yearID", "nameFirst", "nameLast")])
            .limit(k))


def load_baseball_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Create the baseball database and its tables if absent, and replace their contents.

    ``paths`` names each table's comma-separated text files, every file with one header line; fields are
    bound by position and an empty field is NULL. Quotation marks are ordinary characters, so files of any
    size are read in parallel.
    """
    loaded = {}
    for table, columns in BASEBALL_TABLES.items():
        schema = StructType.fromDDL(columns)
        name = catalog.create_table(spark, BASEBALL_DATABASE, table, schema)
        loaded[table] = catalog.load_overwrite(scan_with_header(spark, paths[table], schema, null=""), name)
    return loaded


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name, its columns of each type, and its rows."""
    def typed(rows: DataFrame, kind: str) -> int:
        return sum(f.dataType.simpleString() == kind for f in rows.schema)

    rows = [(name, *[typed(t, kind) for kind in ("string", "int", "double")], t.count()) for name, t in tables.items()]
    return next(iter(tables.values())).sparkSession.createDataFrame(
        rows, "table_name string, n_string int, n_int int, n_double int, n_rows bigint")
