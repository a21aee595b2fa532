"""Sources: the project's tables, downloaded texts and stored search responses."""
