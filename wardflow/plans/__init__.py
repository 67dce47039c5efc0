"""Event models implemented as DataFrame transformations: staging, patients and attendances."""
