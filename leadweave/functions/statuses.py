"""Business rules based on a contract's normalized ``status``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid contract statuses.
ACTIVE = "active"
CANCELLED = "cancelled"
PENDING = "pending"


def is_active() -> Column:
    """Check whether the contract is in force and counts toward active premium."""
    return F.col("status") == ACTIVE


def is_pending() -> Column:
    """Check whether the contract is signed but not completed."""
    return F.col("status") == PENDING


def is_conversion() -> Column:
    """Check whether the contract was ever completed: active or cancelled, but not pending."""
    return F.col("status").isin(ACTIVE, CANCELLED)


def has_accepted_status() -> Column:
    """Check whether the status is an accepted value. A null status yields null."""
    return F.col("status").isin(ACTIVE, CANCELLED, PENDING)


def active_premium() -> Column:
    """Return the premium if the contract is active, otherwise null."""
    return F.when(is_active(), F.col("premium"))
