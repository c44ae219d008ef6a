"""Read the portal's access configuration from its JSON document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from stayline.functions.json_text import parse_document, valid_document_or_null
from stayline.schemas import TABLE_SCHEMAS
from stayline.session import create_empty_df
from stayline.sources.paths import exists

ACCESS_CONFIG_KEY = "config/users.json"

# Password hashes are omitted from the schema, so the parser skips them and they are never loaded into a column.
_CONFIG_SCHEMA = "users map<string, struct<role string, display_name string>>, client_access map<string, array<string>>"


def read_access_config(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per account in the ``portal_users`` schema, or no rows if the document is missing or malformed.

    Grants for usernames without an account are dropped, since those users cannot sign in.
    """
    if not exists(spark, path):
        return create_empty_df(spark, TABLE_SCHEMAS["portal_users"])
    config = (
        spark.read.text(path, wholetext=True)
        .select(parse_document("value", _CONFIG_SCHEMA).alias("parsed"))
        .select(valid_document_or_null("parsed").alias("config"))
    )
    accounts = config.select(explode("config.users").alias("username", "account"))
    grants = config.select(
        explode("config.client_access").alias("username", "client_ids")
    )
    return accounts.join(grants, "username", "left").selectExpr(
        "username", "account.role AS user_role", "account.display_name", "client_ids"
    )
