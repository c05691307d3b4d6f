"""Transit domain logic, as DataFrame transformations that are independent of the storage layer."""
