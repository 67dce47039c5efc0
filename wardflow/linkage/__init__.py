"""Record linkage: resolve patient identities and link amendments to the events they supersede."""
