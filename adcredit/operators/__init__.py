"""DataFrame -> DataFrame operators.  None of them collects, caches or changes
session settings; each returns a lazy DataFrame that Catalyst plans as a whole."""
