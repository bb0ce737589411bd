"""Exception types that let a scheduler distinguish job failures."""


class JobError(RuntimeError):
    """Base class for expected job failures, reported with a message and no stack trace."""


class ConfigurationError(JobError):
    """A setting is missing, or a location refers to the wrong type of storage."""


class NoSalesError(JobError):
    """The input has no sale lines, so continuing would empty the target tables."""


class InvalidDeliveryError(JobError):
    """A strict load found a directory with an invalid record or no CSV files."""


class MissingTableError(JobError):
    """A table was not found: the path is wrong, or the upstream job hasn't run yet."""


class ConcurrentModificationError(JobError):
    """Another job changed the warehouse after this one opened it."""


class RowCountError(JobError):
    """The row count in a database does not match the number of rows written."""


class ConvergenceError(JobError):
    """An iterative algorithm reached its iteration limit before converging."""
