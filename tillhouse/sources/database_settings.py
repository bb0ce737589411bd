"""Database connection settings. JDBC URLs and credentials come only from configuration."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession

from tillhouse.errors import ConfigurationError
from tillhouse.sources.scratch import new_scratch_path

DEFAULTS = {
    "connections": "8",
    "createNamespace": "CREATE SCHEMA IF NOT EXISTS {namespace}",
    "renameTable": "ALTER TABLE {draft} RENAME TO {name}",
}
# Dialect-specific overrides, keyed by the subprotocol that follows ``jdbc:`` in the URL.
DEFAULTS_BY_DIALECT = {
    "clickhouse": {
        "isolationLevel": "NONE",
        "createNamespace": "CREATE DATABASE IF NOT EXISTS {namespace}",
        "createOptions": (
            "ENGINE = MergeTree ORDER BY ({order}) SETTINGS data_type_default_nullable = 1"
        ),
        "renameTable": "RENAME TABLE {draft} TO {full_name}",
    },
    "derby": {"createNamespace": "", "renameTable": "RENAME TABLE {draft} TO {name}"},
}
DIALECT_ALIASES = {"ch": "clickhouse"}


@dataclass(frozen=True)
class DatabaseSettings:
    """Connection settings and DDL templates for a database.

    ``options`` are passed through to Spark's JDBC source. ``create_namespace`` runs before a write.
    ``create_options`` is appended to ``CREATE TABLE``, with ``{order}`` replaced by the sort key.
    ``rename_table`` renames the staging table ``{draft}`` to ``{name}``, or to the
    namespace-qualified ``{full_name}``.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(repr=False)
    namespace: str
    connections: int
    create_namespace: str
    create_options: str
    rename_table: str

    @classmethod
    def named(cls, spark: SparkSession, name: str, url: str = "") -> DatabaseSettings:
        """Load the settings for database ``name``; ``url`` overrides the configured URL."""
        url = url or get_database_setting(spark, name, "url")
        if not url:
            raise ConfigurationError(
                f"set spark.tillhouse.{name}.url to a JDBC address"
            )
        dialect = url.removeprefix("jdbc:").partition(":")[0]
        defaults = {
            **DEFAULTS,
            **DEFAULTS_BY_DIALECT.get(DIALECT_ALIASES.get(dialect, dialect), {}),
        }

        def get_setting(option: str) -> str:
            return get_database_setting(spark, name, option, defaults.get(option, ""))

        jdbc_options = ("user", "password", "driver", "isolationLevel")
        return cls(
            url,
            {
                option: value
                for option in jdbc_options
                if (value := get_setting(option))
            },
            namespace=get_setting("namespace"),
            connections=int(get_setting("connections")),
            create_namespace=get_setting("createNamespace"),
            create_options=get_setting("createOptions"),
            rename_table=get_setting("renameTable"),
        )


def embedded_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a temporary Derby database, for trying out jobs without a server.

    It runs inside this Spark process and opens no port, so remote executors can't connect to it.
    """
    scratch_uri = urlparse(new_scratch_path(spark, "database"))
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    if not is_local_mode or scratch_uri.scheme not in ("", "file"):
        raise ConfigurationError(
            "an embedded database needs local mode; set the address of a database"
        )
    path = unquote(scratch_uri.path)
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{path}.log")
    return f"jdbc:derby:{path};create=true"


def get_database_setting(
    spark: SparkSession, name: str, option: str, default: str = ""
) -> str:
    """Return ``spark.tillhouse.<name>.<option>`` from the Spark config.

    Falls back to the ``TILLHOUSE_<NAME>_<OPTION>`` environment variable, then to ``default``.
    """
    env_value = os.environ.get(f"tillhouse_{name}_{option}".upper(), default)
    return spark.conf.get(f"spark.tillhouse.{name}.{option}", env_value)
