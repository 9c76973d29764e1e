"""Explicit input table schemas. Types are never inferred, so season codes are always strings."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_GAME_FIELDS = dict(
    game_id=_STRING,
    league=_STRING,
    season=_STRING,
    match_date=_DATE,
    home_team=_STRING,
    away_team=_STRING,
)
_PROBABILITY_FIELDS = dict(prob_a=_DOUBLE, prob_d=_DOUBLE, prob_h=_DOUBLE)

SCHEMAS = {
    "league_schedule": _build_schema(
        row_id=_LONG,
        scraped_at=_TIMESTAMP_NTZ,
        **_GAME_FIELDS,
        score=_STRING,
        home_xg=_DOUBLE,
        away_xg=_DOUBLE,
        matchweek=_INT,
        notes=_STRING,
    ),
    "cup_schedule": _build_schema(
        row_id=_LONG,
        scraped_at=_TIMESTAMP_NTZ,
        **_GAME_FIELDS,
        stage=_STRING,
        score=_STRING,
        notes=_STRING,
    ),
    "stored_matches": _build_schema(
        **_GAME_FIELDS,
        home_score=_INT,
        away_score=_INT,
        home_xg=_DOUBLE,
        away_xg=_DOUBLE,
    ),
    "elo_history": _build_schema(
        row_id=_LONG, team=_STRING, valid_from=_DATE, elo=_DOUBLE
    ),
    "elo_feed": _build_schema(
        row_id=_LONG,
        fetched_at=_TIMESTAMP_NTZ,
        team=_STRING,
        valid_from=_STRING,
        elo=_DOUBLE,
    ),
    "squad_ratings": _build_schema(
        team=_STRING,
        league=_STRING,
        version_id=_LONG,
        updated_on=_STRING,
        overall=_STRING,
    ),
    "squad_versions": _build_schema(
        version_id=_LONG, edition=_STRING, updated_on=_STRING
    ),
    "team_aliases": _build_schema(canonical=_STRING, aliases=ArrayType(_STRING)),
    "competitions": _build_schema(league=_STRING, settings_json=_STRING),
    "published_forecasts": _build_schema(
        **_GAME_FIELDS,
        home_elo_missing=_BOOLEAN,
        away_elo_missing=_BOOLEAN,
        home_squad_rating_missing=_BOOLEAN,
        away_squad_rating_missing=_BOOLEAN,
        **_PROBABILITY_FIELDS,
    ),
    "holdout_forecasts": _build_schema(
        run_id=_LONG, game_id=_STRING, **_PROBABILITY_FIELDS
    ),
    "model_runs": _build_schema(
        run_id=_LONG,
        model_name=_STRING,
        purpose=_STRING,
        random_state=_INT,
        n_estimators=_INT,
        max_depth=_INT,
        min_samples_leaf=_INT,
        min_samples_split=_INT,
        max_features=_STRING,
    ),
}

GAME_COLUMNS = tuple(_GAME_FIELDS)
MATCH_COLUMNS = tuple(SCHEMAS["stored_matches"].names)
