"""DataFrame transformations that build the hospital and ICU datasets."""
