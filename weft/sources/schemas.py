"""Explicit schemas of the stored inputs. Reading with a schema avoids inference
passes and fails fast when a file does not hold the expected columns."""

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


ACCESS_LOG = _schema(
    ("line_id", LongType()),
    ("server", StringType()),
    ("received_at", TimestampType()),
    ("line", StringType()),
)

BASKETS = _schema(
    ("basket_id", LongType()),
    ("declared", StringType()),
    ("items", ArrayType(StringType(), True)),
)

MEMBERS = _schema(("user_id", LongType()), ("name", StringType()))
TWEETS = _schema(("tweet_id", LongType()), ("text", StringType()))
HASHTAGS = _schema(("hashtag_id", LongType()), ("tag", StringType()))
FOLLOWS = _schema(("follower_id", LongType()), ("followee_id", LongType()))
SENT = _schema(("user_id", LongType()), ("tweet_id", LongType()))
MENTIONS = _schema(("tweet_id", LongType()), ("user_id", LongType()))
TWEET_TAGS = _schema(("tweet_id", LongType()), ("hashtag_id", LongType()))

REGISTER_LINES = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

TABLES = {
    "access_log": ACCESS_LOG,
    "baskets": BASKETS,
    "members": MEMBERS,
    "tweets": TWEETS,
    "hashtags": HASHTAGS,
    "follows": FOLLOWS,
    "sent": SENT,
    "mentions": MENTIONS,
    "tweet_tags": TWEET_TAGS,
    "register_lines": REGISTER_LINES,
}
