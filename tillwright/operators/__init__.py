"""DataFrame transformations for use with `DataFrame.transform`. None of them writes output."""
