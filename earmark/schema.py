"""Column names and schemas for the inputs and the five marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SESSION_ID = "audition_id"
USER = "puid"
PLATFORM = "usage_platform_ru"
BUSINESS_DATE = "msk_business_dt_str"
APP_VERSION = "app_version"
ADULT = "adult_content_flg"
HOURS = "hours"
LONG_HOURS = "hours_sessions_long"
KIDS = "kids_content_flg"
GEO = "usage_geo_id"

TITLE = "main_content_id"
CONTENT_TYPE = "main_content_type"
TITLE_NAME = "main_content_name"
DURATION = "main_content_duration_hours"
GENRE_LIST = "published_topic_title_list"
AUTHOR = "main_author_id"

DELIVERY_ID = "delivery_id"
SENT_AT = "sent_at"
CHANGE_ID = "change_id"
CHANGED_AT = "changed_at"
IS_REMOVED = "is_removed"

GENRE = "genre"
SESSION_DATE = "session_date"


def _struct(columns: Mapping[str, type[DataType]]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of ``schemas`` into one schema, preserving order."""
    return StructType([field for schema in schemas for field in schema])


SESSIONS = _struct(
    {
        SESSION_ID: LongType,
        USER: StringType,
        PLATFORM: StringType,
        BUSINESS_DATE: StringType,
        APP_VERSION: StringType,
        ADULT: BooleanType,
        HOURS: DoubleType,
        LONG_HOURS: DoubleType,
        KIDS: BooleanType,
        TITLE: StringType,
        GEO: StringType,
    }
)
TITLES = _struct(
    {
        TITLE: StringType,
        CONTENT_TYPE: StringType,
        TITLE_NAME: StringType,
        DURATION: DoubleType,
        GENRE_LIST: StringType,
        AUTHOR: StringType,
    }
)
SESSION_FEED = concat_schemas(
    _struct({DELIVERY_ID: LongType, SENT_AT: TimestampType}), SESSIONS
)
TITLE_FEED = concat_schemas(
    _struct({CHANGE_ID: LongType, CHANGED_AT: TimestampType, IS_REMOVED: BooleanType}),
    TITLES,
)

MARTS = {
    "user_content_mart": _struct(
        {
            USER: StringType,
            TITLE: StringType,
            "total_hours": DoubleType,
            "sessions_count": LongType,
            "finished_percent": DoubleType,
            "is_completed": IntegerType,
            "last_listening_date": DateType,
            "days_spent": IntegerType,
            "avg_session_hours": DoubleType,
        }
    ),
    "user_genre_mart": _struct(
        {
            USER: StringType,
            GENRE: StringType,
            "total_hours": DoubleType,
            "sessions_count": LongType,
            "completed_count": LongType,
            "genre_rank": IntegerType,
            "adult_count": LongType,
            "kids_count": LongType,
        }
    ),
    "user_mart": _struct(
        {
            USER: StringType,
            "total_hours": DoubleType,
            "active_days": LongType,
            "unique_content_count": LongType,
            "unique_genres_count": LongType,
            "completion_rate": DoubleType,
            "favorite_genre": StringType,
            "favorite_content_type": StringType,
            "favourite_platform": StringType,
            "last_date": DateType,
            "adult_content_count": LongType,
            "kids_content_count": LongType,
        }
    ),
    "content_mart": _struct(
        {
            TITLE: StringType,
            "unique_users": LongType,
            "total_hours": DoubleType,
            "avg_finished_percent": DoubleType,
            "platforms_count": LongType,
            "popularity": DoubleType,
        }
    ),
    "daily_user_mart": _struct(
        {
            USER: StringType,
            SESSION_DATE: DateType,
            "day_of_week": StringType,
            "content_count": LongType,
            "hours_spent": DoubleType,
            "sessions_count": LongType,
        }
    ),
}
MART_NAMES = tuple(MARTS)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def require_columns(
    df: DataFrame,
    expected_schema: StructType,
    label: str,
    alternative_types: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Validate ``df`` against ``expected_schema`` and return it unchanged. Extra columns are allowed.

    ``alternative_types`` maps column names to a second accepted type. All mismatches are reported in one error.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] not in (
            field.dataType,
            (alternative_types or {}).get(field.name),
        ):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{label}: {'; '.join(errors)}")
    return df
