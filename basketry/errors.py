"""Exception types raised by basketry."""


class BasketryError(Exception):
    """Base class for all basketry errors."""


class MissingTableError(BasketryError):
    """A job needs a table that has not been published."""


class ConcurrentChangeError(BasketryError):
    """A concurrent writer committed first, so no part of this change was published."""


class SchemaMismatchError(BasketryError):
    """An input column is missing or has an incompatible type."""


class RequiredValueError(BasketryError):
    """A strict load found nulls in required columns."""

    def __init__(self, table: str, bad_rows: int):
        super().__init__(
            f"{bad_rows} rows offered to {table} have a null in a required column"
        )
        self.bad_rows = bad_rows


class StaleReportsError(BasketryError):
    """The stored reports were built from a different version of the star schema."""


class NotConvergedError(BasketryError):
    """A model did not converge within the maximum number of iterations."""
