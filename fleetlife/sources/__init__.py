"""Reading delivered lines, truth files and stored layers."""
