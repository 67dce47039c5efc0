"""Reports on wait times, crowding, patients and source feed health."""
