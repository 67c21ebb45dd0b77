"""Analytics implemented as DataFrame transformations, independent of where the input is stored."""
