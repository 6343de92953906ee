"""Column expressions over object names such as
``mainnet/daily_data/transactions/2022-12-11/part-00000.csv``.

An object name is ``<network>/<granularity>/<entity>/<rest>``.  The day a file
holds is written right after the entity folder, up to the next ``/`` or ``_``
(``2022-12-11/part-0.csv`` and ``2022-12-11_part-0.csv`` both carry
2022-12-11; ``2022-12-11.p0.csv`` carries none).  All of these are plain
Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder names of the two logs inside a network's daily data.
TRANSACTIONS = "transactions"
ACTIONS = "action_receipt_actions"
ENTITIES = (TRANSACTIONS, ACTIONS)
DAILY = "daily_data"
MAINNET = "mainnet"


def entity_prefix(network: str, entity: str, granularity: str = DAILY) -> str:
    """Object-name prefix of one log of one network, e.g. ``mainnet/daily_data/transactions/``."""
    return f"{network}/{granularity}/{entity}/"


def _as_column(name) -> Column:
    return F.col(name) if isinstance(name, str) else name


def path_piece(name, index: int) -> Column:
    """The index-th (1-based) piece of the name split on '/', null when missing."""
    parts = F.split(_as_column(name), "/")
    return F.when(F.size(parts) >= index, F.element_at(parts, index))


def last_piece(name) -> Column:
    return F.element_at(F.split(_as_column(name), "/"), -1)


def is_marker(name) -> Column:
    """Marker objects such as ``_SUCCESS`` start their last piece with '_'."""
    return last_piece(name).startswith("_")


def parse_iso_day(text) -> Column:
    """A ``yyyy-MM-dd`` day, or null when the text is not exactly a real date."""
    text = _as_column(text)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def day_after_entity(name) -> Column:
    """File day of a name: the text after the entity folder (third piece) up to '/' or '_'."""
    name = _as_column(name)
    rest = F.regexp_extract(name, r"^[^/]*/[^/]*/[^/]*/([^/_]*)", 1)
    return parse_iso_day(rest)


def file_day(name, prefix: str) -> Column:
    """File day of a name under a known folder prefix; null when the name is elsewhere."""
    name = _as_column(name)
    rest = F.substring_index(F.substring(name, len(prefix) + 1, 1 << 30), "/", 1)
    rest = F.substring_index(rest, "_", 1)
    return F.when(name.startswith(prefix), parse_iso_day(rest))
