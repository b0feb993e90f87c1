"""Readers and writers: tables folder, CSV drops and exports, versioned processed tables."""
