from aulario.cli import main

main()
