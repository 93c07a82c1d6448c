"""Jobs and queries over film reviews and logged model scores."""
