"""DataFrame transformations: cohorts, timelines, features, visits, splits and metrics."""
