"""The listening mart: plays of tracks and episodes, with listener and content dimensions."""
