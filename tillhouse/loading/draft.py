"""A view of the stored tables that includes a load's uncommitted rows."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from tillhouse.schema import TABLES
from tillhouse.sources.warehouse import Tables


class Draft(Mapping[str, DataFrame]):
    """Table mapping that lets each load step read the uncommitted rows of earlier steps.

    Each step stages its rows in ``added``. All tables are written in parallel at the end of the load.
    """

    def __init__(self, stored: Tables):
        self.stored = stored
        self.added: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        df = self.stored[name]
        return (
            df.unionByName(self.added[name].select(df.columns))
            if name in self.added
            else df
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored)

    def __len__(self) -> int:
        return len(self.stored)

    def additions(self) -> dict[str, DataFrame]:
        """Return the added rows projected to each table's schema, ready to append."""
        return {
            name: df.select(TABLES[name].columns) for name, df in self.added.items()
        }
