"""Models trained on gameplay and past mailings to replace the projection's fixed assumptions."""
