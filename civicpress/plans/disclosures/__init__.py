"""Financial interests that officials disclose in their yearly statements."""
