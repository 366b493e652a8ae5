"""Input table definitions. Each table is a Parquet file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthbook import schemas
from hearthbook.operators.frames import select_columns


@dataclass(frozen=True)
class InputTable:
    """The name and schema of an input table."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table lazily with its declared schema, without opening files for schema inference."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with the schema inferred from its files."""
        return spark.read.parquet(self.path(data_dir))

    def read_checked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the declared columns, raising ``ValueError`` if any are missing from the files."""
        return select_columns(self.read_as_stored(spark, data_dir), self.schema.names)


LEDGER = InputTable("ledger_transactions", schemas.LEDGER)
HISTORY = InputTable("historical_transactions", schemas.RAW_HISTORY)
STAGED = InputTable("staged_transactions", schemas.STAGED)
REVIEW = InputTable("review_transactions", schemas.REVIEW)
SHEETS = InputTable("sheet_rows", schemas.SHEET)
DOWNLOADS = InputTable("bank_exports", schemas.DOWNLOADS)
SHEET_FILES = InputTable("sheet_files", schemas.SHEET_FILES)
LEDGER_UPLOADS = InputTable("edited_ledger_sheets", schemas.LEDGER_UPLOADS)
OWNERS = InputTable("account_owners", schemas.ACCOUNT_OWNERS)
STATS = InputTable("subcategory_stats", schemas.SUBCATEGORY_STATS)
TAXONOMY = InputTable("subcategories", schemas.TAXONOMY)
ALIASES = InputTable("subcategory_aliases", schemas.ALIASES)
RULES = InputTable("category_rules", schemas.RULES)
