"""Report plans per feed (national, US, municipal, provincial), the
cross-feed panel, publishing jobs, and table-level entry functions."""
