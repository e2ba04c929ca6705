"""Person-level views of hires: rosters, audit samples and identity resolution."""
