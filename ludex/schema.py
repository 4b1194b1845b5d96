"""Declared shape of the video-game market catalogue.

Every stored table has one explicit ``StructType`` plus the rules the
catalogue enforces on it: required columns, text length limits, enum
labels, column defaults, keys and references.  The raw feeds that arrive
unvalidated have their own schemas.  Everything here is data, so the
validation jobs in :mod:`ludex.operators.quality` stay generic.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
SMALLINT = T.ShortType()
STRING = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()
PRICE = T.DecimalType(6, 2)
PERCENT = T.DecimalType(5, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    """Schema and integrity rules of one stored table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    labels: dict[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    # (column, parent table, parent column)
    references: tuple[tuple[str, str, str], ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    score_range: dict[str, tuple[int, int]] = field(default_factory=dict)
    # Columns that hold 0 or a year within YEARS.
    years: tuple[str, ...] = ()
    # Checked when rows are inserted, not when they are updated.
    not_negative: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType


YEARS = (1901, 2155)

# Enum labels in their declared spelling and order.
ESRB_RATINGS = ("E", "E10+", "T", "M", "AO", "UNRATED")
FUNDING_SOURCES = ("SELF_FUNDED", "PUBLISHER_FUNDED", "CROWDFUNDED", "GRANT", "MIXED")
MONETIZATION_MODELS = (
    "PREMIUM",
    "F2P_COSMETIC",
    "F2P_PAY2WIN",
    "PREMIUM_PLUS_DLC",
    "SUBSCRIPTION",
    "MIXED",
)
PUBLISHER_TIERS = ("MAJOR", "MID", "INDIE_LABEL", "SELF_PUBLISHED")
LICENSE_TYPES = ("FREE", "ROYALTY", "SUBSCRIPTION", "PROPRIETARY")
ENGINE_SCALES = ("HOBBYIST", "INDIE", "AA", "AAA", "ALL")
PLATFORM_TYPES = ("PC_STOREFRONT", "CONSOLE", "HANDHELD", "CLOUD")
DLC_TYPES = ("STORY", "COSMETIC", "SEASON_PASS", "SOUNDTRACK", "UTILITY", "BUNDLE")

# Rule names and messages that validation jobs report.
RULE_REQUIRED = "required"
RULE_TOO_LONG = "too_long"
RULE_BAD_NUMBER = "bad_number"
RULE_OUT_OF_RANGE = "out_of_range"
RULE_BAD_DATE = "bad_date"
RULE_BAD_LABEL = "bad_label"
RULE_UNKNOWN_REFERENCE = "unknown_reference"
RULE_DUPLICATE_KEY = "duplicate_key"
# The catalogue's own rule messages, used verbatim as rule names.
MSG_SCORE_RANGE = "Metacritic score must be between 0 and 100"
MSG_NEGATIVE_PRICE = "Price cannot be negative"

DEVELOPER = TableSpec(
    name="developer",
    schema=_struct(
        ("developer_id", BIGINT),
        ("name", STRING),
        ("country", STRING),
        ("founded_year", SMALLINT),
        ("team_size", INT),
        ("is_independent", BOOL),
        ("parent_company", STRING),
    ),
    key=("developer_id",),
    required=("developer_id", "name"),
    max_length={"name": 100, "country": 60, "parent_company": 100},
    defaults={"is_independent": True},
    years=("founded_year",),
)

PUBLISHER = TableSpec(
    name="publisher",
    schema=_struct(
        ("publisher_id", BIGINT),
        ("name", STRING),
        ("country", STRING),
        ("tier", STRING),
        ("founded_year", SMALLINT),
    ),
    key=("publisher_id",),
    required=("publisher_id", "name"),
    max_length={"name": 100, "country": 60},
    labels={"tier": PUBLISHER_TIERS},
    years=("founded_year",),
)

GAME_ENGINE = TableSpec(
    name="game_engine",
    schema=_struct(
        ("engine_id", BIGINT),
        ("name", STRING),
        ("developer_company", STRING),
        ("license_type", STRING),
        ("is_open_source", BOOL),
        ("typical_scale", STRING),
    ),
    key=("engine_id",),
    required=("engine_id", "name"),
    max_length={"name": 80, "developer_company": 80},
    labels={"license_type": LICENSE_TYPES, "typical_scale": ENGINE_SCALES},
    defaults={"is_open_source": False},
)

PLATFORM = TableSpec(
    name="platform",
    schema=_struct(
        ("platform_id", BIGINT),
        ("name", STRING),
        ("manufacturer", STRING),
        ("platform_type", STRING),
        ("launch_year", SMALLINT),
    ),
    key=("platform_id",),
    required=("platform_id", "name"),
    max_length={"name": 60, "manufacturer": 60},
    labels={"platform_type": PLATFORM_TYPES},
    years=("launch_year",),
)

GENRE = TableSpec(
    name="genre",
    schema=_struct(("genre_id", BIGINT), ("name", STRING), ("parent_genre_id", BIGINT)),
    key=("genre_id",),
    required=("genre_id", "name"),
    max_length={"name": 60},
    references=(("parent_genre_id", "genre", "genre_id"),),
)

GAME = TableSpec(
    name="game",
    schema=_struct(
        ("game_id", BIGINT),
        ("title", STRING),
        ("release_date", DATE),
        ("esrb_rating", STRING),
        ("developer_id", BIGINT),
        ("publisher_id", BIGINT),
        ("engine_id", BIGINT),
        ("dev_budget_usd", BIGINT),
        ("marketing_budget_usd", BIGINT),
        ("dev_duration_months", INT),
        ("team_size_at_launch", INT),
        ("base_price_usd", PRICE),
        ("is_free_to_play", BOOL),
        ("funding_source", STRING),
        ("monetization_model", STRING),
        ("early_access", BOOL),
        ("copies_sold_est", INT),
        ("revenue_est_usd", BIGINT),
        ("peak_ccu", INT),
        ("metacritic_score", INT),
        ("user_review_pct", PERCENT),
        ("total_reviews", INT),
        ("award_count", INT),
        ("on_subscription_day1", BOOL),
    ),
    key=("game_id",),
    required=("game_id", "title", "developer_id", "publisher_id"),
    max_length={"title": 150},
    labels={
        "esrb_rating": ESRB_RATINGS,
        "funding_source": FUNDING_SOURCES,
        "monetization_model": MONETIZATION_MODELS,
    },
    defaults={
        "base_price_usd": Decimal("0.00"),
        "is_free_to_play": False,
        "early_access": False,
        "award_count": 0,
        "on_subscription_day1": False,
    },
    references=(
        ("developer_id", "developer", "developer_id"),
        ("publisher_id", "publisher", "publisher_id"),
        ("engine_id", "game_engine", "engine_id"),
    ),
    score_range={"metacritic_score": (0, 100)},
)

GAME_GENRE = TableSpec(
    name="game_genre",
    schema=_struct(("game_id", BIGINT), ("genre_id", BIGINT), ("is_primary", BOOL)),
    key=("game_id", "genre_id"),
    required=("game_id", "genre_id"),
    defaults={"is_primary": False},
    references=(("game_id", "game", "game_id"), ("genre_id", "genre", "genre_id")),
)

LISTING = TableSpec(
    name="listing",
    schema=_struct(
        ("listing_id", BIGINT),
        ("game_id", BIGINT),
        ("platform_id", BIGINT),
        ("price_usd", PRICE),
        ("is_exclusive", BOOL),
        ("subscription_included", BOOL),
        ("platform_release_date", DATE),
    ),
    key=("listing_id",),
    required=("listing_id", "game_id", "platform_id"),
    defaults={"is_exclusive": False, "subscription_included": False},
    references=(("game_id", "game", "game_id"), ("platform_id", "platform", "platform_id")),
    unique=(("game_id", "platform_id"),),
    not_negative=("price_usd",),
)

DLC = TableSpec(
    name="dlc",
    schema=_struct(
        ("dlc_id", BIGINT),
        ("game_id", BIGINT),
        ("title", STRING),
        ("price_usd", PRICE),
        ("dlc_type", STRING),
        ("release_date", DATE),
    ),
    key=("dlc_id",),
    required=("dlc_id", "game_id"),
    max_length={"title": 150},
    labels={"dlc_type": DLC_TYPES},
    references=(("game_id", "game", "game_id"),),
)

CATALOG: dict[str, TableSpec] = {
    t.name: t
    for t in (DEVELOPER, PUBLISHER, GAME_ENGINE, PLATFORM, GENRE, GAME, GAME_GENRE, LISTING, DLC)
}
CATALOG_TABLES = tuple(CATALOG)

# Raw feeds, exactly as delivered.  Game columns of the change feed keep
# their wire types: integers as bigint, several values as raw text.
GAME_INTAKE_SCHEMA = _struct(
    ("record_id", BIGINT),
    ("batch_id", STRING),
    ("changed_at", TIMESTAMP),
    ("received_at", TIMESTAMP),
    ("game_id", BIGINT),
    ("fields", T.ArrayType(STRING, True)),
    ("title", STRING),
    ("release_date", STRING),
    ("esrb_rating", STRING),
    ("developer_id", BIGINT),
    ("publisher_id", BIGINT),
    ("engine_id", BIGINT),
    ("dev_budget_usd", BIGINT),
    ("marketing_budget_usd", BIGINT),
    ("dev_duration_months", BIGINT),
    ("team_size_at_launch", BIGINT),
    ("base_price_usd", STRING),
    ("is_free_to_play", BOOL),
    ("funding_source", STRING),
    ("monetization_model", STRING),
    ("early_access", BOOL),
    ("copies_sold_est", BIGINT),
    ("revenue_est_usd", BIGINT),
    ("peak_ccu", BIGINT),
    ("metacritic_score", BIGINT),
    ("user_review_pct", STRING),
    ("total_reviews", BIGINT),
    ("award_count", BIGINT),
    ("on_subscription_day1", BOOL),
)

LISTING_INTAKE_SCHEMA = _struct(
    ("record_id", BIGINT),
    ("changed_at", TIMESTAMP),
    ("received_at", TIMESTAMP),
    ("game_id", BIGINT),
    ("platform_id", BIGINT),
    ("price_usd", STRING),
    ("is_exclusive", BOOL),
    ("subscription_included", BOOL),
    ("platform_release_date", STRING),
)

REGISTRATION_REQUEST_SCHEMA = _struct(
    ("request_id", BIGINT),
    ("requested_at", TIMESTAMP),
    ("title", STRING),
    ("developer_id", BIGINT),
    ("publisher_id", BIGINT),
    ("genre_id", BIGINT),
    ("platform_id", BIGINT),
    ("price_usd", STRING),
)

FEEDS: dict[str, T.StructType] = {
    "game_intake": GAME_INTAKE_SCHEMA,
    "listing_intake": LISTING_INTAKE_SCHEMA,
    "registration_request": REGISTRATION_REQUEST_SCHEMA,
}

# Game columns a change-feed record may carry (everything but the key).
GAME_FEED_COLUMNS = tuple(c for c in GAME.columns if c != "game_id")
