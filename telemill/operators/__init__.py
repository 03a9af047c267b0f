"""DataFrame-to-DataFrame transformations. None of them modifies a target table."""

# Ids and names are not unique across controllers, so keys must include the parent identifiers.
APPLICATION_KEY = ["controller", "application"]
SERIES_KEY = [*APPLICATION_KEY, "metric_id"]
# SERIES_KEY reordered for windows and joins: sorts are faster with the most selective column first.
SERIES_KEY_ID_FIRST = ["metric_id", *APPLICATION_KEY]
