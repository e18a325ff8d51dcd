"""Transit jobs composed from the generic operators: network, fares,
headways, validation, bundle assembly, serving, search and analytics."""
