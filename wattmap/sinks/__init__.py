"""Writers: versioned outputs with commit markers, and named CSV reports."""
