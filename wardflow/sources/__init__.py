"""Event sources: landing folders, converted files, and table snapshots of both."""
